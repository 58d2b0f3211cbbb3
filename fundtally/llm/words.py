"""Tokenize a batch of texts into words, represented as offsets into a single array of code points."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundtally.llm.arrays import SliceHasher, lengths_to_bounds, flatten_bytes

LETTERS = r"[\pL\pM]"
LETTERS_AND_DIGITS = r"[\pL\pM\pN]"

# Long texts are processed in chunks of about this many characters, split at whitespace or common punctuation.
_PIECE = 1 << 18
_BETWEEN_WORDS = re.compile(r"[\s\x00-/:-@\[-`{-\x7f、。，]")

_CODE_POINTS = 0x110000
_case_fold_table_cache: dict[tuple[str, int], np.ndarray] = {}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _case_fold_table(char_class: str, size: int) -> np.ndarray:
    """Return a lookup table mapping the first `size` code points to lowercase, or to 0 if not in `char_class`."""
    if (char_class, size) not in _case_fold_table_cache:
        characters = pa.array(
            list(np.arange(size, dtype="<u4").tobytes().decode("utf-32-le", "replace"))
        )
        folded = pc.if_else(
            pc.match_substring_regex(characters, char_class),
            pc.utf8_lower(characters),
            "\0",
        )
        _case_fold_table_cache[char_class, size] = _code_points(
            flatten_bytes(folded)[0].tobytes().decode()
        )
    return _case_fold_table_cache[char_class, size]


def fold(texts: Sequence[str], char_class: str) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one array of lowercase code points, replacing characters outside `char_class` with 0.

    A 0 separator precedes each text and follows the last. Returns the array and the offsets of those separators.
    """
    code_points = _code_points("\0".join(["", *texts, ""]))
    table = _case_fold_table(
        char_class,
        min(1 << int(code_points.max(initial=255)).bit_length(), _CODE_POINTS),
    )
    return table.take(code_points), lengths_to_bounds([len(text) + 1 for text in texts])


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive runs of letters and digits.

    Word i is `starts[i]:ends[i]` of the concatenated texts, in which text t begins at `text_starts[t]`.
    `bounds` holds the range of word indices for each text.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, separator_offsets = fold(texts, LETTERS_AND_DIGITS)
        is_word_char = code_points != 0
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = separator_offsets[:-1] + 1
        self.bounds = np.searchsorted(self.starts, separator_offsets)
        self._hashes = SliceHasher(code_points)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hashes.of(self.starts, self.ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Return a hash of the first `length` characters of each word."""
        return self._hashes.of(self.starts, np.minimum(self.ends, self.starts + length))

    def suffix_hashes(self, length: int) -> np.ndarray:
        """Return a hash of the last `length` characters of each word."""
        return self._hashes.of(np.maximum(self.starts, self.ends - length), self.ends)


def _chunk_texts(
    texts: Sequence[str],
) -> Iterator[tuple[Sequence[int], int, Sequence[str]]]:
    """Yield (text indices, character offset, chunks), batching consecutive short texts and splitting long ones."""
    for is_long, group in groupby(enumerate(texts), lambda item: len(item[1]) > _PIECE):
        indices, group_texts = zip(*group)
        if not is_long:
            yield indices, 0, group_texts
            continue
        for index, text in zip(indices, group_texts):
            start = 0
            while start < len(text):
                delimiter = _BETWEEN_WORDS.search(text, start + _PIECE)
                end = delimiter.start() if delimiter else len(text)
                yield [index], start, [text[start:end]]
                start = end


class WordMetrics:
    """Per-word values computed by `metric_fn` and stored in `figures`, for texts of any length.

    `places` has one row of start offsets and one of end offsets, relative to each word's text. `bounds` holds the
    range of word indices for each text. Unlike TokenizedTexts, this stores no per-character data.
    """

    def __init__(
        self, texts: Sequence[str], metric_fn: Callable[[TokenizedTexts], np.ndarray]
    ):
        metrics = []
        spans = []
        word_counts = np.zeros(len(texts), np.int64)
        for indices, offset, chunks in _chunk_texts(texts):
            words = TokenizedTexts(chunks)
            chunk_word_counts = np.diff(words.bounds)
            shifts = np.repeat(offset - words.text_starts, chunk_word_counts)
            metrics.append(metric_fn(words))
            spans.append(
                np.array([words.starts + shifts, words.ends + shifts], np.int32)
            )
            word_counts[list(indices)] += chunk_word_counts
        self.figures = np.concatenate(metrics)
        self.places = np.hstack(spans)
        self.bounds = lengths_to_bounds(word_counts)
