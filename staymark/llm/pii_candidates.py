"""Column expressions that extract candidate PII spans and their features.

Generators are regular expressions tuned for recall, so their matches overlap and include dates,
versions and order numbers. All run in linear time, and none recurses on long repetitions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymark.operators.frames import alias_columns

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARACTERS = 30
_COUNTED_CHARACTERS = ("0-9", "A-Z", "a-z", " ", "./:-", "!#$%&*+=?@")

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "logged in from", "adresse", "servidor"),
    "card": ("card", "visa", "amex", "mastercard", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "ring",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "sozialversicherung",
        "seguro social",
    ),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "bearer",
        "passwort",
        "clave",
    ),
}
# Keywords and units that precede or follow non-PII numbers and codes.
NON_PII_KEYWORDS = (
    "version",
    "release",
    "build",
    "commit",
    "checksum",
    "order",
    "invoice",
    "isbn",
    "sku",
    "part",
    "ticket",
    "section",
    "pages",
    "total",
    "price",
    "date",
    "years",
    "bestellung",
    "commande",
)
UNITS = ("%", "€", "eur", "usd", "kg", "km", "bytes", "people", "views")
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "sk-",
)


class CandidateGenerator(NamedTuple):
    """A rule that emits leftmost non-overlapping matches of ``pattern`` as candidates of ``kind``.

    ``hint`` is a cheap prefilter regex that the text must match, and ``check`` validates a match.
    A ``base`` generator emits only valid matches, which count as PII regardless of model score.
    An ``overlapping`` generator tries every start offset, so a match that fails its checksum cannot
    mask another. Its pattern must have a bounded length and no capture groups.
    """

    kind: str
    pattern: str
    hint: str
    check: Callable[[Column], Column] | None = None
    base: bool = False
    overlapping: bool = False


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas inside ``func`` use it."""
    return F.transform(F.array(value), lambda item: func(item))[0]


def inclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive scan of an integer array using ``combine``, whose identity must be 0.

    The stride doubles on each pass, so the cost is O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(exponents, array, scan_step)

    return bound(values, scan)


def _keep_characters(value: Column, char_class: str) -> Column:
    return F.regexp_replace(value, f"[^{char_class}]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _keep_characters(value, "0-9")
    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(min_digits, 19), total % 10 == 0).otherwise(
        False
    )


def is_card(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits that pass the Luhn check."""
    return _passes_luhn(value, 13)


def is_iban(value: Column) -> Column:
    """Check whether the value's letters and digits pass the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(
        _keep_characters(value, "A-Z0-9"), "^(.{4})(.*)$", "$2$1"
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_phone(value: Column) -> Column:
    return F.length(_keep_characters(value, "0-9")).between(8, 15)


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_OBFUSCATED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT )"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT )"
_SECRET_KEYWORD = f"(?i:{'|'.join(CONTEXT_KEYWORDS['secret'])})"
# The cheap lookbehind comes first, so the expensive one only runs after "=" or ":".
_AFTER_SECRET_KEYWORD = (
    rf"""(?:(?<=[=:] ?["']?)(?<={_SECRET_KEYWORD}\w{{0,20}}["']? ?[=:] ?["']?)"""
    rf"|(?<= )(?<={_SECRET_KEYWORD} |{_SECRET_KEYWORD} is ))"
)
_WHOLE_VALUE = r"""(?:(?<=")[^"\n]{6,200}+(?=")|[^\s"'=:][^\s"']{4,}[^\s"'.,;)])"""
GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip, base=True
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "[0-9]",
        lambda v: _passes_luhn(v, 16),
        base=True,
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, base=True
    ),
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART
        + rf"{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++){{1,4}}",
        "dot|DOT",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})"
        r"(?![0-9])",
        "[0-9]{4}",
        is_card,
        overlapping=True,
    ),
    CandidateGenerator(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|(?<![0-9])[0-9]{2,5})"
        r"(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
        "[0-9]{2}",
        _is_phone,
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        "[0-9]{4}",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "[A-Z][0-9]",
        is_iban,
        overlapping=True,
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})[\w-]{8,}+",
        "[0-9]|[A-Z]{20}",
    ),
    CandidateGenerator("secret", _AFTER_SECRET_KEYWORD + _WHOLE_VALUE, _SECRET_KEYWORD),
)
# Any text with a candidate matches this pattern, so most texts are skipped after a single search.
_PREFILTER_PATTERN = "[0-9@:=]|dot|DOT|[A-Z]{20}"


def candidates(text: Column) -> Column:
    """Extract ``(kind, start, end, value, before, after, valid, base)`` spans, in code points."""
    all_spans = F.concat(
        *[_generate_candidates(text, generator) for generator in GENERATORS]
    )
    eligible_spans = F.filter(all_spans, lambda span: span["valid"] | ~span["base"])
    return F.when(text.rlike(_PREFILTER_PATTERN), eligible_spans).otherwise(F.array())


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a candidate's format and context."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")

    format_features = [
        *[kind == name for name in KINDS],
        candidate["valid"],
        F.length(value),
        *[
            F.length(_keep_characters(value, char_class))
            for char_class in _COUNTED_CHARACTERS
        ],
        value.rlike(r"^\+|[(\[]|::"),
        value.startswith("0"),
        value.rlike(r"[0-9]{3}[ .-][0-9]{2,3}[ .-][0-9]{4}$"),
        value.rlike(r"^(?:19|20)[0-9]{2}[^0-9]|[^0-9](?:19|20)[0-9]{2}$"),
        value.rlike(r"[^A-Za-z](?:com|org|net|edu|gov|[a-z]{2})$"),
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
    ]
    context_features = [
        F.coalesce(
            *[
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            ]
        ),
        is_preceded_by(NON_PII_KEYWORDS)
        | after.rlike(rf"^ ?(?:{'|'.join(UNITS)})(?!\p{{L}})"),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"(?:\w|\w-|[0-9][ .,:/])\z")
        | after.rlike(r"^(?:\w|-\w|[ .,:/][0-9])"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    find_matches = (
        _find_overlapping_matches if generator.overlapping else _find_leftmost_matches
    )
    return F.when(text.rlike(generator.hint), find_matches(text, generator)).otherwise(
        F.array()
    )


def _find_leftmost_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find non-overlapping matches, deriving offsets and context from the gaps between them."""

    def build_candidates(values: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: _build_candidate(
                generator, value, ends[i], gaps[i], gaps[i + 1]
            ),
        )

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return bound(
            inclusive_scan(lengths, lambda a, b: a + b),
            lambda ends: build_candidates(values, gaps, ends),
        )

    matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    return bound(F.array(matches, F.split(text, generator.pattern)), locate_matches)


def _find_overlapping_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Capture overlapping matches and their context by lookahead, consuming one character each."""
    lookahead = f"(?=({generator.pattern})((?s:.{{0,{CONTEXT_CHARACTERS}}})))."

    def build_candidates(
        values: Column, right_contexts: Column, segments: Column
    ) -> Column:
        def build_span(n_consumed: Column, i: Column) -> Column:
            context_indices = F.sequence(
                F.greatest(i - CONTEXT_CHARACTERS, F.lit(0)), i
            )
            consumed_text = F.array_join(
                F.transform(context_indices, lambda j: segments[j]), ""
            )
            before = F.left(consumed_text, F.length(consumed_text) - 1)
            end = n_consumed - 1 + F.length(values[i])
            return _build_candidate(
                generator, values[i], end, before, right_contexts[i]
            )

        lengths = F.transform(segments, lambda segment: F.length(segment))
        return F.transform(inclusive_scan(lengths, lambda a, b: a + b), build_span)

    def locate_matches(parts: Column) -> Column:
        values = parts[0]
        right_contexts = parts[1]
        gaps = parts[2]
        segments = F.transform(
            values, lambda value, i: F.concat(gaps[i], F.left(value, F.lit(1)))
        )
        return bound(
            segments,
            lambda segments: build_candidates(values, right_contexts, segments),
        )

    def locate_if_nonempty(values: Column) -> Column:
        parts = F.array(
            values,
            F.regexp_extract_all(text, F.lit(lookahead), 2),
            F.split(text, lookahead),
        )
        return F.when(F.size(values) > 0, bound(parts, locate_matches)).otherwise(
            F.array()
        )

    return bound(F.regexp_extract_all(text, F.lit(lookahead), 1), locate_if_nonempty)


def _build_candidate(
    generator: CandidateGenerator,
    value: Column,
    end: Column,
    before: Column,
    after: Column,
) -> Column:
    return F.struct(
        *alias_columns(
            kind=F.lit(generator.kind),
            start=end - F.length(value),
            end=end,
            value=value,
            before=F.right(before, F.lit(CONTEXT_CHARACTERS)),
            after=F.left(after, F.lit(CONTEXT_CHARACTERS)),
            valid=generator.check(value) if generator.check else F.lit(True),
            base=F.lit(generator.base),
        )
    )
