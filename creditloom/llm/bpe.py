"""Divide-and-conquer byte-level BPE: encode two halves, then re-encode around their boundary (a monoid operation).

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded alone, yields the same
two tokens: the first merge across a boundary would also happen in that pair alone. Two encoded halves can thus
be joined by re-encoding a window around the boundary. Once the window's outer tokens are unchanged, every
adjacent pair comes from a valid encoding, which proves that nothing outside the window can change.

The tree has two levels. Between split-pattern matches the window is empty, so joining is concatenation.
Each match is split recursively down to single bytes. Identical subtrees are cached per task.
"""

import base64
import heapq
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.batches import BoundedCache, apply_row_udf, apply_batch_udf
from creditloom.llm.tokens import ID_TYPE, encode_by_words, read_vocabulary
from creditloom.runtime import broadcast_object

# Pre-tokenisation pattern for byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_IDS = 1024

# Bytes of text per batch for word deduplication. A decoder often runs alongside the encoder in a separate process.
TEXT_BATCH_BYTES = 20 << 20

Tokens = tuple[bytes, ...]


class TreeCodec:
    """Encodes and decodes individual texts using a token rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._subtrees = BoundedCache(self._reduce, capacity=150_000)
        self._windows = BoundedCache(self._merge, capacity=100_000)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, treating null as empty."""
        return encode_by_words(texts, self._encode_words)

    def decode(self, ids: bytes | None) -> bytes | None:
        """Decode packed token ids to bytes. Return None for null, truncated or out-of-vocabulary ids."""
        if ids is None or len(ids) % ID_TYPE.itemsize:
            return None
        try:
            return self._concatenate(np.frombuffer(ids, ID_TYPE))
        except KeyError:
            return None

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent spans within one split-pattern match."""
        radius = 1
        while left and right:
            window = left[-radius:] + right[:radius]
            merged = self._windows[b"".join(window)]
            if (radius >= len(left) or merged[0] == window[0]) and (
                radius >= len(right) or merged[-1] == window[-1]
            ):
                return left[:-radius] + merged + right[radius:]
            radius *= 2
        return left + right

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_matches, words.to_pylist()), pa.binary())

    def _encode_matches(self, text: str) -> bytes:
        tokens: list[bytes] = []
        for match in map(str.encode, self._matches(text)):
            # Emit a match that is in the vocabulary as one token, even if merging would not produce it.
            tokens += (match,) if match in self._ranks else self._reduce(match)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _reduce(self, data: bytes) -> Tokens:
        middle = len(data) // 2
        return (
            self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])
            if middle
            else (data,)
        )

    def _merge(self, data: bytes) -> Tokens:
        """Encode a window's bytes by merging the lowest-ranked pair, leftmost first, until no merges remain."""
        end_by_start = {start: start + 1 for start in range(len(data))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(data[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(data)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if end_by_start.get(start) == boundary and end_by_start[boundary] == end:
                del end_by_start[boundary], start_by_end[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(data[start:end] for start, end in end_by_start.items())

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        return self._concatenate(ids[: len(ids) // 2]) + self._concatenate(
            ids[len(ids) // 2 :]
        )


class BytePairEncoding:
    """Encodes and decodes DataFrame columns using a rank file with one base64 token and its rank per line.

    Both operations are row-wise: other columns are preserved, duplicate rows get identical results, and an
    existing column with the output name is overwritten.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        lines = map(
            str.split, read_vocabulary(rank_file, "byte_bpe_50k.tiktoken").splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = broadcast_object(spark, ranks)

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add each full text's packed ids (see ``tokens``), without special tokens. Null and empty texts yield no ids."""
        get_ranks = self._ranks
        return df.withColumn(
            output_col,
            apply_batch_udf(
                lambda: TreeCodec(get_ranks()).encode,
                "binary",
                text_col,
                TEXT_BATCH_BYTES,
            ),
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded bytes. Null, truncated or out-of-vocabulary ids yield null."""
        get_ranks = self._ranks
        return df.withColumn(
            output_col,
            apply_row_udf(lambda: TreeCodec(get_ranks()).decode, "binary", ids_col),
        )
