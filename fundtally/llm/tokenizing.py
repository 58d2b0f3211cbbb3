"""Encode texts to token ids using a Hugging Face `tokenizers` file."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundtally.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    reduce_segments,
)
from fundtally.llm.tasks import broadcast_lazy

# Encoding batch size. Larger batches have fewer distinct words per byte.
ENCODED_BYTES = 1 << 23

_WORD_CACHE_SIZE = 1_000_000
_ID_LIST_TYPE = pa.list_(pa.uint32())

_WHITESPACE = " \t\n\r"
# Excludes punctuation used in contractions and common special tokens.
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD_PATTERN = re.compile(f"[{_LATIN_LETTERS}]+")
# Covers every case where the per-word path splits a text or bypasses the tokenizer's own preprocessing.
_PROBE_TEXTS = [
    *(
        f"{ws}Word{punct}é{punct}{ws}{ws}it's{punct}{punct}{ws}12{ws}"
        for ws in _WHITESPACE
        for punct in _PUNCTUATION
    ),
    *(f"{letter} a{letter}{letter}Z" for letter in _LATIN_LETTERS),
]

# Byte classes. In UTF-8, an accented Latin letter is a lead byte followed by a continuation byte.
_SPACE, _STOP, _LETTER, _LEAD, _TAIL = range(1, 6)
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(_WHITESPACE.encode())] = _SPACE
_BYTE_KINDS[list(_PUNCTUATION.encode())] = _STOP
_BYTE_KINDS[list(_LATIN_LETTERS.encode("ascii", "ignore"))] = _LETTER
_BYTE_KINDS["À".encode()[0]] = _LEAD
_BYTE_KINDS[[letter.encode()[1] for letter in _LATIN_LETTERS if letter >= "À"]] = _TAIL


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and where punctuation follows a letter. Return the words and their bounds per text."""
    data, bounds = flatten_bytes(texts)
    byte_kinds = np.frombuffer(
        data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8
    )
    non_space = byte_kinds != _SPACE
    is_word_start = np.ones(len(data) + 1, bool)
    is_letter_end = byte_kinds == _LETTER
    is_letter_end[1:] |= (byte_kinds[:-1] == _LEAD) & (byte_kinds[1:] == _TAIL)
    is_word_start[1:-1] = ~non_space[:-1] | (
        is_letter_end[:-1] & (byte_kinds[1:] == _STOP)
    )
    is_word_start[bounds] = True
    is_word_start = is_word_start[:-1] & non_space
    words = binary_array(
        data[non_space], np.flatnonzero(np.append(is_word_start[non_space], True))
    )
    return words.view(pa.string()), np.searchsorted(
        np.flatnonzero(is_word_start), bounds
    )


class TextEncoder:
    """Encodes texts to token ids without special tokens, padding or truncation.

    Many tokenizers encode each word independently. If this one does so on the probe texts, each word is
    encoded once and cached, which is many times faster. Otherwise, the encoder falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._spelling = str.maketrans(
            {letter: self._prepared(letter) for letter in _LATIN_LETTERS}
        )
        probes = pa.array(_PROBE_TEXTS)
        self.goes_by_word = all(
            map(np.array_equal, self._by_word(probes), self._by_text(probes))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids, with `end_id` after each text, and its bounds per text."""
        ids, bounds = (
            self._by_word(texts) if self.goes_by_word else self._by_text(texts)
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(map(self._ids_of, texts.to_pylist()), _ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = _pretokenize(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), lengths_to_bounds(
            reduce_segments(np.add, ids.value_lengths().to_numpy(), bounds)
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words. Those with only Latin letters go directly to the tokenizer's model, which is 3x faster."""
        ids = []
        bounds = [0]
        tokenize = self._tokenizer.model.tokenize
        is_plain = _PLAIN_WORD_PATTERN.fullmatch
        for word in words:
            if is_plain(word):
                normalized = (
                    word.lower() if word.isascii() else word.translate(self._spelling)
                )
                ids += [token.id for token in tokenize(normalized)]
            else:
                ids += self._ids_of(word)
            bounds.append(len(ids))
        return list_array(np.array(ids, np.uint32), bounds)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, using the cache where possible. The words must be distinct."""
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words.to_pylist())])
        if len(ids) <= _WORD_CACHE_SIZE and ids.nbytes <= 32 * _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a lazily built encoder to the executors. The file only needs to exist on the driver."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return broadcast_lazy(spark, lambda: TextEncoder(tokenizer_json))
