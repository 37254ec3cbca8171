"""Token ids from a ``tokenizers`` JSON file, for use inside a task."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staymark.llm import arrays

# Latin letters, which normalise to letters whatever stands beside them; "İ" does not.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(ord("İ")))))
_PROBE_TEXT = (
    " One two,\tTHREE!?\n\nfour's:  (five).\r\n67 8\x0b!\x0cGrößenwahn... \u0301eΣ Σ "
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


class TextEncoder:
    """Encodes whole texts without adding special tokens, and ends each with ``end_id``.

    A tokenizer that marks word ends and drops white space gives a text the ids of its words in
    turn. If a probe text confirms that, each distinct word goes through the library only once.
    With ``plain_specials``, the name of a special token inside a text is ordinary text.
    """

    def __init__(self, definition: str, end_id: int, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._end_id = end_id
        self._speller = arrays.CachedWordEncoder(self._spell)

        self._is_wordwise = False
        if getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._model_letters = {
                ord(c): self._as_the_model_sees(c) for c in _PLAIN_LETTERS
            }
            probe = pa.array([_PROBE_TEXT, _PLAIN_LETTERS])
            self._is_wordwise = self._wordwise(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has; a null text is empty."""
        texts = texts.fill_null("")
        lists = self._wordwise(texts) if self._is_wordwise else self._whole(texts)
        ids, offsets = arrays.flatten_lists(lists)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0] for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(each.ids, np.int32) for each in encodings], pa.list_(pa.int32())
        )

    def _wordwise(self, texts: pa.Array) -> pa.ListArray:
        """Words are cut into letters and closing punctuation, to leave fewer distinct ones."""
        words = arrays.split_on_whitespace(texts)
        data, offsets = arrays.flatten_bytes(words.vocabulary)
        stems = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        stems = pc.if_else(_are_plain(stems), stems, words.vocabulary)
        cuts = np.repeat(offsets, 2)[:-1]
        cuts[1::2] += pc.binary_length(stems).to_numpy()
        ids, ends = arrays.flatten_lists(
            self._speller(arrays.unflatten_bytes(data, cuts, pa.string()))
        )
        return arrays.spelled_out(
            arrays.to_list_array(ids, ends[::2]), words.codes, words.offsets
        )

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Words of plain letters are prepared letter by letter, and go straight to the model."""
        is_plain = _are_plain(words)
        tokenize = self._tokenizer.model.tokenize
        line = " ".join(words.filter(is_plain).to_numpy(zero_copy_only=False))
        ids, ends = [], [0]
        for word in line.translate(self._model_letters).split():
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids))
        plain = arrays.to_list_array(np.array(ids, np.int32), np.array(ends))
        together = pa.concat_arrays([self._whole(words.filter(~is_plain)), plain])
        return together.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _as_the_model_sees(self, letter: str) -> str:
        if normalizer := self._tokenizer.normalizer:
            letter = normalizer.normalize_str(letter)
        if splitter := self._tokenizer.pre_tokenizer:
            letter = "".join(piece for piece, _ in splitter.pre_tokenize_str(letter))
        return letter


def _are_plain(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
