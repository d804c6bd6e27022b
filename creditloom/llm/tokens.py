"""Tokenize texts into binary values of little-endian unsigned 32-bit token ids.

Training code can memory-map this layout directly, and Spark transfers it without processing each id.
"""

import json
import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from creditloom.llm.batches import slices

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_WORDS_PER_CALL = 128
_WORD_BATCH_BYTES = 1 << 18

# Byte class lookup tables. In UTF-8, non-ASCII whitespace starts with one of the four bytes listed.
_BYTES = np.arange(256)
_IS_NON_SPACE_START = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(string.punctuation.encode()))


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read a vocabulary file, by default from ``TOKENIZER_DIR``. Executors do not need a copy of the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or name its folder in TOKENIZER_DIR."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )


def _offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _array_from_offsets(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offsets into that array.

    Splits only where the byte-level pre-tokenizer pattern always does: at a space followed by non-whitespace,
    and at punctuation after a letter. No token spans these boundaries, so words can be encoded independently.
    """
    text_offsets, data = _offsets_and_bytes(texts.fill_null(""))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_START[data[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _array_from_offsets(word_offsets, data, pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, Sequence[np.ndarray]]:
    """Dictionary-encode the words from ``_split_words`` and return them with the text offsets of each slice."""
    words, text_offsets = zip(*map(_split_words, slices(texts)), strict=True)
    return pa.chunked_array(words).dictionary_encode().combine_chunks(), text_offsets


def encode_by_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the token ids of each text, treating null as empty. Each distinct word is encoded only once.

    Splitting and encoding need several times the memory of their input, so both run one slice at a time.
    """
    words, text_offsets_by_slice = _dictionary_encode_words(texts)
    pa.default_memory_pool().release_unused()
    word_ids = pa.concat_arrays(
        list(map(encode_words, slices(words.dictionary, _WORD_BATCH_BYTES)))
    )
    chunks, remaining = [], words.indices
    for text_offsets in text_offsets_by_slice:
        offsets, ids = _offsets_and_bytes(word_ids.take(remaining[: text_offsets[-1]]))
        chunks.append(_array_from_offsets(offsets[text_offsets], ids, pa.binary()))
        remaining = remaining[text_offsets[-1] :]
    return pa.concat_arrays(chunks)


class BulkTokenizer:
    """Batch encoder for a ``tokenizers`` definition. Special token strings are treated as ordinary text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._plain_byte_level = (
            [
                pre_tokenizer.get(key)
                for key in ("type", "use_regex", "add_prefix_space")
            ]
            == ["ByteLevel", True, False]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, treating null as empty."""
        if self._plain_byte_level:
            return encode_by_words(texts, self._encode_words)
        return pa.array(
            [self._ids(text or "").tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize each run of words in one call, then split the ids back into words by token byte length."""
        offsets, data = _offsets_and_bytes(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        continues_run = (data[starts] == ord(" ")) & _IS_NON_SPACE_START[second_bytes]
        continues_run[::_WORDS_PER_CALL] = False
        runs = _array_from_offsets(
            np.append(starts[~continues_run], len(data)), data, pa.string()
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *map(self._ids, runs.to_pylist())])
        return _array_from_offsets(
            ID_BYTES
            * np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right"),
            ids,
            pa.binary(),
        )
