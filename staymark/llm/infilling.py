"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), using in-place block rotation.

Each text is scanned to choose two split points, and sentinels are inserted into its bytes:
``<P>prefix<M>middle<S>suffix``. A three-reversal rotation then moves the suffix before the middle
(``psm`` format) or before the prefix (``spm`` format). Inverting the rotation and removing the
sentinels restores the text exactly. Both directions are row-wise projections and need no shuffle.
"""

import hashlib
import struct
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from staymark.llm import arrays
from staymark.llm.tables import limit_arrow_batches

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SWAP_CHUNK_BYTES = 1 << 16
_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "form": pa.string(),
        "units": pa.int64(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
    }
)


class InfillingExample(NamedTuple):
    """A training example. Lengths are in code points, and are null for the plain format."""

    text: str
    form: str
    units: int
    prefix_chars: int | None = None
    middle_chars: int | None = None


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting settings for the FIM transformation.

    Attributes:
        seed: Hashed with the document id to choose the split points and the format.
        rate_pct: The percentage of texts to transform.
        spm_pct: The percentage of transformed texts that use the suffix-first ``spm`` format.
        sentinels: The markers inserted before the prefix, the middle and the suffix.
    """

    seed: int = 42
    rate_pct: int = 50
    spm_pct: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} can overlap"
                )

    def rearrange(self, doc_id: int | None, text: bytes) -> InfillingExample:
        """Convert one UTF-8 text to a training example."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        *split_hashes, rate_hash, form_hash = struct.unpack_from(">4I", digest)
        boundaries = find_unit_boundaries(text)
        markers = [sentinel.encode() for sentinel in self.sentinels]
        if (
            not text
            or rate_hash % 100 >= self.rate_pct
            or any(marker in text for marker in markers)
        ):
            return InfillingExample(text.decode(), PLAIN, len(boundaries) - 1)

        low, high = sorted(
            int(boundaries[split_hash % len(boundaries)]) for split_hash in split_hashes
        )
        buffer = bytearray(text)
        for offset, marker in zip((high, low, 0), reversed(markers), strict=True):
            buffer[offset:offset] = marker
        middle_start = low + len(markers[0])
        suffix_start = high + len(markers[0]) + len(markers[1])
        form = SPM if form_hash % 100 < self.spm_pct else PSM
        rotate(buffer, 0 if form == SPM else middle_start, suffix_start)
        lengths = len(text[:low].decode()), len(text[low:high].decode())
        return InfillingExample(buffer.decode(), form, len(boundaries) - 1, *lengths)

    def restore(self, example: bytes, form: str) -> str:
        """Recover the original text from an example in the given format."""
        buffer = bytearray(example)
        markers = [sentinel.encode() for sentinel in self.sentinels]
        if form != PLAIN:
            prefix_start, middle_start, suffix_start = map(buffer.index, markers)
            rotate(buffer, suffix_start, {SPM: prefix_start, PSM: middle_start}[form])
            for offset, marker in reversed(
                [(buffer.index(marker), marker) for marker in markers]
            ):
                del buffer[offset : offset + len(marker)]
        return buffer.decode()


def with_examples(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add an ``example`` struct column ``(text, form, units, prefix_chars, middle_chars)``.

    A unit is a word with its leading ASCII whitespace, or the text's trailing whitespace. Both
    split points are sampled from all unit boundaries, regardless of text length; if they coincide,
    the middle is empty. Texts that are null, empty or contain a sentinel stay in the plain format,
    with null converted to an empty string. Rows with the same id get the same random values, as do
    all rows with a null id.

    Row order and existing columns are preserved, and empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def rearrange(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            map(config.rearrange, doc_ids.to_pylist(), encoded), _EXAMPLE_TYPE
        )

    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn("example", rearrange("doc_id", F.make_valid_utf8("text")))


def restore_text(
    text: Column | str, form: Column | str, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Recover the original text from an example's text and format, or null if either is null."""

    @F.arrow_udf("string")
    def restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.binary()).to_pylist(), forms.to_pylist(), strict=True)
        originals = [None if None in pair else config.restore(*pair) for pair in pairs]
        return pa.array(originals, pa.string())

    return restore(text, form)


def find_unit_boundaries(text: bytes) -> np.ndarray:
    """Return the byte offsets where a text can be split: its start and the end of every unit."""
    is_space = arrays.is_space(np.frombuffer(text, np.uint8))
    is_boundary = np.ones(len(text) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place using three reversals."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in constant extra memory by swapping chunks from both ends."""
    while size := min((end - start) // 2, _SWAP_CHUNK_BYTES):
        head = slice(start, start + size)
        tail = slice(end - size, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = head.stop, tail.start
