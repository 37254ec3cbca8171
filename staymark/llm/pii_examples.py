"""Synthetic PII and hard negatives inserted into passages, for training without annotated text.

All values are randomly generated from templates, so none comes from a real person.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymark.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
    NON_PII_KEYWORDS,
    UNITS,
    candidates,
    is_card,
    is_iban,
)
from staymark.llm.tables import hash_sample, stage_table
from staymark.operators.frames import alias_columns

NUM_EXAMPLES = 8_000
_PASSAGE_CHARACTERS = 200

# Character set for each template placeholder; "??" marks two check digits.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "$": "!#$%&*+/?",
}
# Formats that are PII in any context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~.~~@~~~~~.com",
        "~~~~~ [at] ~~~~ [dot] org",
        "~~~#(at)~~~~~~(dot)de",
        "~~~~ at ~~~~~~ dot com",
    ),
    "ip": (
        "1##.!#.#.1##",
        "2001:&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&",
        "2a0#:&&&&::&&&:&&&&",
    ),
    "card": (
        "4#############??",
        "5### #### #### ##??",
        "4###-####-####-##??",
        "37###########??",
        "34## ###### ###??",
        "4##########??",
    ),
    "phone": (
        "+1 (!##) !##-####",
        "+4# !# #### ####",
        "+3#!########",
        "(!##) !##-####",
        "!##-!##-####",
        "!##.!##.####",
        "0! ## ## ## ##",
        "(0!#) #### ####",
        "0!# #### ####",
    ),
    "national_id": ("!##-##-####",),
    "iban": (
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "NL?? BANK #### #### ##",
    ),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "*" * 32) for prefix in KEY_PREFIXES
    ),
}
# Formats that are PII only after a context keyword.
_AMBIGUOUS_FORMATS = {
    "phone": (
        "!#########",
        "0!# #######",
        "!## ### ###",
        "!##-####",
        "0!##/######",
        "!## ### ####",
    ),
    "national_id": ("!########",),
    "secret": (
        "&" * 12,
        "&" * 20,
        "&" * 32,
        "&" * 40,
        "#" + "*" * 23,
        "~~~~~~###",
        "^~#~~#~~~$#~~~",
        "**$**#***",
        "*" * 13 + "/" + "*" * 6 + "#+" + "*" * 18,
    ),
}
# Plain words that are secrets only when assigned to a keyword, as in "password=...".
_ASSIGNED_FORMATS = ("~" * 7, "~" * 10, "~" * 19)
# Non-PII formats that resemble PII.
_HARD_NEGATIVE_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "1#/0#/20##",
    "19##-20##",
    "1#:3#:0#",
    "!# ### ###",
    "!##.###.###",
    "!#####",
    "!###.####",
    "1#.#.!####.!##",
    "978-#-###-#####-#",
    "~~~~ at ~~~ dot ~~~~~~",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "XR##^^^^####",
    "~~~~~-19",
    "~~~_~~~~#_~~~~~",
    "INTERNATIONALISATION",
    "1###########",
    "!###-##-###-#####",
    "1## ### ####",
)
_ASSIGNMENT_SEPARATORS = (": ", "=", ' = "')
_KEYWORD_SEPARATORS = (*_ASSIGNMENT_SEPARATORS, " ", " is ", " no. ", " me on ")
_VALUE_SUFFIXES = (" ", ". ", ", ", "\n", '" ', ") ")


def generate_synthetic_examples(
    spark: SparkSession,
    num_rows: int = NUM_EXAMPLES,
    docs: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate ``(text, spans)`` rows with one value each, annotated in ``spans`` if it is PII.

    Values are inserted into passages from at most ``num_rows`` of ``docs``, or else into filler
    text. The passages are unlabelled, so only those without any PII candidates are used.

    Half of the values follow a keyword for their kind; the rest follow an unrelated one or none.
    Card numbers and IBANs may also follow other numbers, and 25% of them get random check digits
    to serve as hard negatives.
    """
    formats = [
        *[
            f"{kind}|plain|{template}"
            for kind, templates in _UNAMBIGUOUS_FORMATS.items()
            for template in templates
        ],
        *[
            f"{kind}|cued|{template}"
            for kind, templates in _AMBIGUOUS_FORMATS.items()
            for template in templates
        ],
        *[f"secret|assigned|{template}" for template in _ASSIGNED_FORMATS],
        *[f"|never|{template}" for template in _HARD_NEGATIVE_FORMATS],
    ]
    spec = F.split(_random_choice(formats, "format"), r"\|")
    kind = F.col("kind")
    examples = spark.range(seed * num_rows, (seed + 1) * num_rows).select(
        "id",
        *alias_columns(
            kind=spec[0],
            rule=spec[1],
            value=_fill_template(spec[2]),
            cue=_random_index(4, "cue"),
        ),
    )

    def is_valid(value: Column) -> Column:
        checks = F.when(kind == "card", is_card(value)).when(
            kind == "iban", is_iban(value)
        )
        return checks.otherwise(True)

    def with_check_digits(number: Column) -> Column:
        return F.replace("value", F.lit("??"), F.lpad(number.cast("string"), 2, "0"))

    variants = F.transform(F.sequence(F.lit(0), F.lit(99)), with_check_digits)
    skip_checksum = ~F.col("value").contains("??") | (_random_index(4, "spoil") == 0)
    unchecked_value = F.when(
        skip_checksum, with_check_digits(_random_index(100, "check"))
    )
    examples = examples.withColumn(
        "value", unchecked_value.otherwise(F.filter(variants, is_valid)[0])
    )

    value = F.col("value")
    cue = F.col("cue")
    rule = F.col("rule")
    pii_keyword = F.coalesce(
        *[
            F.when(kind == name, _random_choice(keywords, "own"))
            for name, keywords in CONTEXT_KEYWORDS.items()
        ]
    )
    use_non_pii_keyword = (cue == 2) & (rule != "plain")
    prefix = F.when(cue < 2, pii_keyword).when(
        use_non_pii_keyword, _random_choice(NON_PII_KEYWORDS, "other")
    )
    follows_number = (cue == 2) & kind.isin("card", "iban")
    prefix = prefix.when(follows_number, _fill_template(F.lit("!#-!##")))
    unit = F.when(
        use_non_pii_keyword & (_random_index(3, "unit") == 0),
        F.concat(F.lit(" "), _random_choice(UNITS, "which")),
    )
    separator = F.when(follows_number, " ").otherwise(
        _random_choice(_KEYWORD_SEPARATORS, "joint")
    )
    before = F.concat_ws("", "opening", F.concat(prefix, separator))
    suffix = F.when(before.endswith('"'), '" ').otherwise(
        _random_choice(_VALUE_SUFFIXES, "ending")
    )
    has_pii_context = (cue < 2) & (
        (rule == "cued")
        | ((rule == "assigned") & separator.isin(*_ASSIGNMENT_SEPARATORS))
    )
    is_pii = is_valid(value) & ((rule == "plain") | has_pii_context)
    span = F.struct(
        kind,
        *alias_columns(start=F.length(before), end=F.length(before) + F.length(value)),
    )
    return _with_context(stage_table(examples), docs, num_rows, seed).select(
        F.concat_ws("", before, value, unit, suffix, "closing").alias("text"),
        F.when(is_pii, F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _with_context(
    examples: DataFrame, docs: DataFrame | None, num_rows: int, seed: int
) -> DataFrame:
    """Add ``opening`` and ``closing`` columns with the text before and after each value."""
    passages = (
        None if docs is None else stage_table(_sample_passages(docs, num_rows, seed))
    )
    if passages is None or not (num_passages := passages.count()):
        filler = _fill_template(F.lit("~~~ ~~~~~ ~~ "))
        return examples.withColumns({"opening": filler, "closing": filler})
    return examples.withColumn("passage", F.col("id") % num_passages + 1).join(
        passages, "passage"
    )


def _sample_passages(docs: DataFrame, num_rows: int, seed: int) -> DataFrame:
    """Sample numbered ``(passage, opening, closing)`` rows, split at a space near the middle."""
    text_hash = F.xxhash64("text", F.lit(seed))
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(1)))
        + 1
    )
    passages = docs.select(
        *alias_columns(
            draw=text_hash, text=F.substring("text", start, _PASSAGE_CHARACTERS)
        )
    )
    split_pattern = f"(?s)^(.{{0,{_PASSAGE_CHARACTERS // 2}}} )(.*)"
    sample = stage_table(hash_sample(passages, F.col("draw"), num_rows))
    is_usable = sample.text.rlike(split_pattern) & (
        F.size(candidates(sample.text)) == 0
    )
    return sample.filter(is_usable).select(
        *alias_columns(
            passage=F.row_number().over(Window.orderBy("draw")),
            opening=F.regexp_extract("text", split_pattern, 1),
            closing=F.regexp_extract("text", split_pattern, 2),
        )
    )


def _random_index(num_choices: int | Column, *salts: str | Column) -> Column:
    return F.pmod(F.xxhash64("id", *map(F.lit, salts)), F.lit(num_choices)).cast("int")


def _random_choice(choices: Sequence[str], salt: str) -> Column:
    return F.lit(list(choices))[_random_index(len(choices), salt)]


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *[F.lit(part) for entry in _ALPHABETS.items() for part in entry]
    )

    def sample_character(placeholder: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, placeholder), placeholder)
        return F.substring(
            alphabet, _random_index(F.length(alphabet), template, position) + 1, 1
        )

    return F.array_join(F.transform(F.split(template, ""), sample_character), "")
