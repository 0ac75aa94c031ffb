"""Encode text to token ids with a Hugging Face tokenizer file, caching each distinct word's ids per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from streamlens.llm.batches import binary_array

# Token ids are always serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 64 << 20
# Every encode call scans the whole word cache, so pass about this much text to amortize the cost.
ENCODE_BATCH_BYTES = 8 << 20
_PIECES_PER_CALL = 256

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = f"^ [{_LATIN_LETTERS}]+$"
_PROBE_TEXT = "The quick fox, it's said,  jumps over 12345 Lazy dogs.\n\n  Ça va?\t(yes) \n no más 漢字 ... end. "
# No piece can contain this string, because pre-tokenization would split it at the space.
_SEPARATOR = "| \x00"


def _byte_mask(members: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_GAPS, _MARKS, _LETTERS = map(
    _byte_mask, (b" \n", b'!"#$%&()*,.', string.ascii_letters.encode())
)
# The possible final bytes of a UTF-8 encoded Unicode whitespace character.
_WHITESPACE_LAST_BYTES = _byte_mask(
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a fixed-size vocabulary and return a function that tasks call to get the encoder.

    Python workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"vocabulary": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["vocabulary"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Text encoder that caches token ids by word.

    Most tokenizers never merge a word with the space after it, so a text's ids are the concatenated ids of its
    words. This is checked against a probe text; if the check fails, each text is encoded whole without the cache.
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        self._tokenizer = _load_tokenizer(vocabulary)
        self._end_id = end_id
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_binary())
        self._spelling = _spelling(self._tokenizer)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        probe_matches = self._word_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids(_PROBE_TEXT)
        self._by_words = probe_matches and _splits_at_spaces(self._tokenizer)
        if not self._by_words:
            self._tokenizer = _load_tokenizer(vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and the id count per text."""
        ids, lengths = (
            self._word_by_word(texts)
            if self._by_words
            else _flatten_ids(map(self._ids, texts.to_pylist()))
        )
        return np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_starts = _pretokenize(texts)
        pieces = pieces.dictionary_encode()
        data, offsets = _buffers(self._look_up(pieces.dictionary).take(pieces.indices))
        return data.view(ID_TYPE), np.diff(offsets[text_starts]) // ID_TYPE.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the serialized token ids of distinct ``words``, encoding and caching any cache misses."""
        while self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            self._words, self._word_ids = (
                cache[: len(cache) // 2] for cache in (self._words, self._word_ids)
            )
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD), bool
        )
        ids = [
            self._encode_plain(words.take(misses[is_plain])),
            *self._encode_others(words.take(misses[~is_plain])),
        ]
        misses = np.append(misses[is_plain], misses[~is_plain])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, pa.concat_arrays(ids).cast(pa.large_binary())]
        )
        return self._word_ids.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode Latin-letter words by translating them to the model's alphabet and calling the model directly."""
        tokenize = self._tokenizer.model.tokenize
        translated = "\n".join(np.asarray(words)).translate(self._spelling)
        token_lists = map(tokenize, translated.split("\n") if len(words) else [])
        return binary_array(
            *_flatten_ids([token.id for token in tokens] for tokens in token_lists)
        )

    def _encode_others(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode the remaining words in batches through the full tokenizer pipeline."""
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            ids = np.array(
                self._ids(_SEPARATOR.join([*np.asarray(batch), ""])), ID_TYPE
            )
            separator_indices = np.flatnonzero(ids == ids[-1])
            yield binary_array(
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1) - 1,
            )


def _load_tokenizer(vocabulary: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    return (
        tokenizer.pre_tokenizer is not None
        and len(tokenizer.pre_tokenizer.pre_tokenize_str("two words")) == 2
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from Latin letters and the leading space to their normalized, pre-tokenized forms."""

    def preprocess(word: str) -> str:
        word = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str(word)
            if tokenizer.pre_tokenizer
            else [(word, None)]
        )
        return "".join(part for part, _ in parts)

    prefix = preprocess(" a").removesuffix("a")
    return {
        ord(char): preprocess(f" {char}").removeprefix(prefix)
        for char in _LATIN_LETTERS
    } | {ord(" "): prefix}


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy pieces, and return them with the index of each text's first piece.

    Splits occur before a space or line feed that follows a word, and before certain punctuation that follows a letter.
    """
    data, offsets = _buffers(texts.cast(pa.large_binary()))
    is_split = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data < ord("0"))
    current = data[candidates]
    previous = data[candidates - 1]
    is_split[candidates] = (_GAPS[current] & ~_WHITESPACE_LAST_BYTES[previous]) | (
        _MARKS[current] & _LETTERS[previous]
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(splits, offsets)


def _buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for id_list in id_lists:
        ids += id_list
        lengths.append(len(id_list))
    return np.array(ids, ID_TYPE), np.array(lengths, np.int64)
