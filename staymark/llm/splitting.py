"""Split texts into pre-tokens exactly as the tokenizer libraries do.

The ``regex`` package is the fastest way to match their patterns from Python, but it may use a
different Unicode version and classify a recently added character as a letter when they do not.
The rare texts containing such a character fall back to the tokenizers library.
"""

import sys
from functools import cache
from itertools import groupby, product

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_CHARACTER_CLASSES = (r"\p{L}", r"\p{M}", r"\p{N}", r"\s")
_PAGE = 0x800
_SURROGATE_PAGE = 0xD800


class RegexSplitter:
    """Callable that returns a pattern's matches for each text, or an empty list for a null text."""

    def __init__(self, pattern: str):
        self._pattern = pattern
        self._disputed = _build_engine_mismatch_pattern()

    def __call__(self, texts: pa.Array) -> list[list[str]]:
        texts, find_all = texts.fill_null(""), regex.compile(self._pattern).findall
        fallback_mask = pc.match_substring_regex(texts, self._disputed).to_pylist()
        return [
            (
                _library_matches(self._pattern, text)
                if needs_fallback
                else find_all(text, concurrent=False)
            )
            for text, needs_fallback in zip(
                texts.to_pylist(), fallback_mask, strict=True
            )
        ]


def _library_matches(pattern: str, text: str) -> list[str]:
    pre_tokens = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text)
    return [pre_token for pre_token, _ in pre_tokens]


@cache
def _build_engine_mismatch_pattern() -> str:
    """Build a pattern matching the characters that the two regex engines classify differently."""
    starts = [
        start for start in range(0, sys.maxunicode, _PAGE) if start != _SURROGATE_PAGE
    ]
    pages = ["".join(map(chr, range(start, start + _PAGE))) for start in starts]
    mismatched_chars = set()
    for char_class, page in product(_CHARACTER_CLASSES, pages):
        matches = regex.findall(f"{char_class}+", page), _library_matches(
            f"{char_class}+", page
        )
        mismatched_chars |= set("".join(matches[0])) ^ set("".join(matches[1]))
    indexed = enumerate(sorted(map(ord, mismatched_chars)))
    runs = [
        [code_point for _, code_point in run]
        for _, run in groupby(indexed, lambda pair: pair[1] - pair[0])
    ]
    ranges = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
    return f"[{ranges}]" if ranges else r"[^\s\S]"
