"""Bounded-space online bin packing of tokenised documents into training sequences.

Each partition keeps a fixed number of open windows (bins) and assigns pieces to them using best fit. If a piece
fits in no window and the limit is reached, the fullest window is emitted. Windows still open at the end of a
partition are merged across partitions in a tree with bounded fan-in. Only these leftover windows are shuffled.
"""

import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.batches import returning_memory, slices, rows_to_arrow_table
from creditloom.llm.tokens import ID_BYTES, ID_TYPE, BulkTokenizer, read_vocabulary
from creditloom.runtime import broadcast_object, stage_as_parquet

# Bytes of text per word deduplication batch. Larger batches reduce tokenisation work but use more memory.
TEXT_BATCH_BYTES = 48 << 20

_PLACEMENT_SCHEMA = pa.schema(
    [
        *[
            (name, pa.int64())
            for name in (
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        ],
        ("ids", pa.binary()),
        ("left_by", pa.int32()),
    ]
)
_free_capacity = attrgetter("free")


@dataclass(frozen=True)
class Packing:
    """Packing settings: each sequence holds ``capacity`` tokens, and each task keeps up to ``open_windows`` open.

    Before a window with more than ``max_padding`` free slots is emitted, it is filled with a prefix of the
    piece that did not fit. With ``max_padding=capacity``, only documents longer than a sequence are split.
    Each merge task combines the leftover windows of ``fan_in`` upstream tasks.
    """

    capacity: int = 2048
    open_windows: int = 32
    max_padding: int = 8
    fan_in: int = 16

    def __post_init__(self):
        if (
            min(self.capacity, self.open_windows, self.max_padding + 1, self.fan_in - 1)
            < 1
        ):
            raise ValueError(
                f"Packing needs room, a window, a padding from 0 and a fan-in from 2, not {self}."
            )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class _Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Holds one task's open windows, fullest first. The merge level and packer id make sequence ids unique."""

    def __init__(self, packing: Packing, level: int, packer_id: int):
        self._packing = packing
        self._number = packer_id
        self._limit = packing.open_windows
        self._next_id = level << 58 | packer_id << 32
        self._windows: list[_Window] = []
        self._emitted: list[tuple] = []

    def add(self, piece: Piece) -> None:
        """Pack a piece, splitting it into sequence-sized chunks if it exceeds the capacity."""
        for start in range(0, piece.length, self._packing.capacity):
            self._place(piece.part(start, start + self._packing.capacity))

    def consolidate(self) -> None:
        """Repack the emptiest window's pieces into the other windows until at most one remains open."""
        while len(self._windows) > 1:
            self._limit = len(self._windows) - 1
            for piece in self._windows.pop().pieces:
                self._place(piece)

    def close(self, as_leftovers: bool) -> None:
        """Flush the open windows, either as finished sequences or as leftovers for the next merge."""
        while self._windows:
            self._emit(self._windows.pop(), self._number if as_leftovers else None)

    def take(self) -> pa.Table:
        """Return the pieces emitted since the last call and clear the buffer."""
        emitted, self._emitted = self._emitted, []
        return rows_to_arrow_table(emitted, _PLACEMENT_SCHEMA)

    def _place(self, piece: Piece) -> None:
        windows, length = self._windows, piece.length
        best_fit_index = bisect.bisect_left(windows, length, key=_free_capacity)
        if (
            best_fit_index == len(windows)
            and len(windows) >= self._limit
            and length < self._packing.capacity
        ):
            fullest = windows.pop(0)
            prefix_length = (
                fullest.free if fullest.free > self._packing.max_padding else 0
            )
            if prefix_length:
                fullest.pieces.append(piece.part(0, prefix_length))
            self._emit(fullest)
            self._place(piece.part(prefix_length, length))
            return
        window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else _Window(self._packing.capacity)
        )
        window.pieces.append(piece)
        window.free -= length
        if window.free:
            bisect.insort(windows, window, key=_free_capacity)
        else:
            self._emit(window)

    def _emit(self, window: _Window, source_packer_id: int | None = None) -> None:
        offset = 0
        for piece in window.pieces:
            doc_id, start, doc_tokens, ids = piece
            self._emitted.append(
                (
                    doc_id,
                    start,
                    piece.length,
                    doc_tokens,
                    self._next_id,
                    offset,
                    ids,
                    source_packer_id,
                )
            )
            offset += piece.length
        self._next_id += 1


def _merge_leftovers(
    leftovers: DataFrame, packing: Packing, level: int, last: bool
) -> DataFrame:
    def merge_group(key: tuple, table: pa.Table) -> pa.Table:
        packer = Packer(packing, level, key[0].as_py())
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        for piece in table.sort_by(sort_keys).select(Piece._fields).to_pylist():
            packer.add(Piece(**piece))
        packer.consolidate()
        packer.close(as_leftovers=not last)
        return packer.take()

    keyed_leftovers = leftovers.withColumn(
        "merger", floor(col("left_by") / packing.fan_in)
    )
    return keyed_leftovers.groupBy("merger").applyInArrow(
        merge_group, from_arrow_schema(_PLACEMENT_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    eos_id: int,
    tokenizer_file: str | None = None,
    packing: Packing = Packing(),
) -> DataFrame:
    """Tokenise every ``text``, append ``eos_id`` and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids``. Pieces are contiguous, and all sequences but one
    need at most ``max_padding`` padding tokens. Null or empty text yields only ``eos_id``, and long text spans
    multiple sequences. Duplicate rows and null ids are packed like any other row. Other columns are ignored, and
    empty input produces empty output.
    """
    get_vocabulary = broadcast_object(
        docs.sparkSession, read_vocabulary(tokenizer_file, "byte_bpe_50k.json")
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    @returning_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        packer = Packer(packing, 0, TaskContext.get().partitionId())
        for text_batch in (
            chunk for batch in batches for chunk in slices(batch, TEXT_BATCH_BYTES)
        ):
            tokenizer = tokenizer or BulkTokenizer(get_vocabulary())
            for token_batch in slices(
                text_batch.set_column(1, "ids", tokenizer.encode(text_batch["text"]))
            ):
                for doc_id, ids in zip(*token_batch.to_pydict().values(), strict=True):
                    packer.add(
                        Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes)
                    )
                yield from packer.take().to_batches()
        packer.close(as_leftovers=True)
        yield from packer.take().to_batches()

    texts = docs.select(col("doc_id").cast("long"), "text")
    levels = [
        stage_as_parquet(
            texts.mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))
        )
    ]
    while (max_packer_id := levels[-1].agg(F.max("left_by")).first()[0]) is not None:
        leftovers = levels[-1].where(col("left_by").isNotNull())
        levels.append(
            stage_as_parquet(
                _merge_leftovers(
                    leftovers, packing, len(levels), last=max_packer_id < packing.fan_in
                )
            )
        )
    return (
        reduce(DataFrame.union, levels).where(col("left_by").isNull()).drop("left_by")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = Packing.capacity
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the piece start offsets (``boundaries``) and ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which is already a valid batch shape.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array([pad_id], ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        concat(token_ids, padding).alias("ids"),
    )
