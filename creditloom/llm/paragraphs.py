"""Hash-based paragraph deduplication: keep the first occurrence of each digest in rank order and remove the rest.

Deduplication units are normalised per word to ignore case, whitespace and punctuation. There are two kinds:

- A paragraph is the shortest sequence of whole lines that reaches ``min_chars``. A long line qualifies on its own,
  while a heading or a licence notice is only ever removed as part of a longer unit.
- A paragraph embedded in the middle of a line has no line breaks. To detect it, the ``min_words`` words starting
  at each local minimum of the word hashes also form a unit (winnowing). These offsets are content-defined, so any
  duplicate of ``min_words + max_gap`` words contains a unit, and at most ``max_gap`` words remain at either end.

Digests are 64-bit: with a trillion units, about one in twenty million is removed because of a hash collision.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from creditloom.llm.batches import BoundedCache, apply_row_udf, returning_memory
from creditloom.llm.shingles import run_start_mask
from creditloom.operators.tables import disable_broadcast

# Columns that identify a document, in sort order.
_DOCUMENT_KEY = ["rank", "doc_id", "version"]
_NON_WORD_PATTERN = re.compile(r"\W+")
_WHITESPACE_CODE_POINTS = [code for code in range(0x3001) if chr(code).isspace()]


def _normalised_hash(word: str) -> int:
    casefolded = unicodedata.normalize("NFKC", word).casefold()
    return xxhash.xxh3_64_intdigest(
        (_NON_WORD_PATTERN.sub("", casefolded) or casefolded).encode()
    )


@dataclass(frozen=True)
class DedupUnits:
    """Length thresholds for deduplication. The defaults detect every 50-word duplicate at any offset."""

    min_chars: int = 200
    min_words: int = 40
    max_gap: int = 10


class _UnitHasher:
    def __init__(self, units: DedupUnits):
        self._units = units
        self._word_hashes = BoundedCache(_normalised_hash)
        self._is_space = np.zeros(sys.maxunicode + 1, bool)
        self._is_space[_WHITESPACE_CODE_POINTS] = True

    def of_text(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit digests in text order, and their code point spans packed as ``start << 32 | end``."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        starts, ends = (
            np.flatnonzero(np.diff(self._is_space[code_points])).reshape(-1, 2).T
        )
        hashes = np.fromiter(
            map(self._word_hashes.__getitem__, text.split()), np.uint64, len(starts)
        )
        line_bounds = np.unique(
            [
                0,
                len(starts),
                *np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))),
            ]
        )
        word_ranges = [
            *self._paragraphs(line_bounds, starts, ends),
            self._pasted(hashes),
        ]
        packed = np.sort(
            np.concatenate(
                [
                    unit_starts << 32 | unit_ends
                    for unit_starts, unit_ends in word_ranges
                ]
            )
        )
        unit_starts, unit_ends = np.divmod(packed[run_start_mask(packed)], 1 << 32)
        units = map(
            memoryview(hashes).__getitem__,
            map(slice, unit_starts.tolist(), unit_ends.tolist()),
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, units), np.uint64, len(unit_starts)
        )
        return digests.astype(np.int64), starts[unit_starts] << 32 | ends[unit_ends - 1]

    def _paragraphs(
        self, line_bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the word ranges of the paragraphs starting at each line, then of those ending at each line."""
        line_starts = starts[line_bounds[:-1]]
        line_ends = ends[line_bounds[1:] - 1]
        last_lines = np.searchsorted(line_ends, line_starts + self._units.min_chars)
        yield line_bounds[:-1][last_lines < len(line_ends)], line_bounds[
            last_lines[last_lines < len(line_ends)] + 1
        ]
        first_lines = (
            np.searchsorted(line_starts, line_ends - self._units.min_chars, "right") - 1
        )
        yield line_bounds[first_lines[first_lines >= 0]], line_bounds[1:][
            first_lines >= 0
        ]

    def _pasted(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit_length = self._units.min_words
        window_size = self._units.max_gap + 1
        candidates = hashes[: max(0, len(hashes) - unit_length + 1)]
        unit_starts = np.arange(max(0, len(candidates) - window_size + 1))
        if len(unit_starts):
            unit_starts += sliding_window_view(candidates, window_size).argmin(axis=1)
        return unit_starts, unit_starts + unit_length

    def of_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per unit. A null digest marks a duplicate of an earlier unit in the same batch."""
        order = pc.sort_indices(batch, [(name, "ascending") for name in _DOCUMENT_KEY])
        doc_keys = zip(
            *batch.select(_DOCUMENT_KEY).take(order).to_pydict().values(), strict=True
        )
        ranked_rows = list(dict(zip(doc_keys, order.to_pylist(), strict=True)).values())
        digests, spans = zip(
            *[self.of_text(batch["text"][row].as_py()) for row in ranked_rows],
            strict=True,
        )
        doc_rows = np.repeat(ranked_rows, list(map(len, digests)))
        digests = np.concatenate(digests)
        spans = np.concatenate(spans)
        _, unique_idx, inverse = np.unique(
            digests, return_index=True, return_inverse=True
        )
        first_idx = unique_idx[inverse]
        is_duplicate = first_idx != np.arange(len(digests))
        overlaps_first = (
            is_duplicate
            & (doc_rows == doc_rows[first_idx])
            & (spans >> 32 < spans[first_idx] % (1 << 32))
        )
        units = (
            batch.select(_DOCUMENT_KEY)
            .take(doc_rows)
            .append_column("span", pa.array(spans))
        )
        return units.append_column(
            "digest", pa.array(digests, mask=is_duplicate)
        ).filter(~overlaps_first)


def _remove_spans(
    text: str | None, spans: list[int] | None
) -> tuple[str | None, list[tuple]]:
    """Remove sorted spans, keeping the adjacent whitespace with more newlines. Return the text and merged spans."""
    if not spans:
        return None, []
    merged: list[list[int]] = []
    for start, end in (divmod(span, 1 << 32) for span in spans):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    bounds = [0, *[offset for span in merged for offset in span], len(text)]
    segments = [
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    for i in range(len(merged)):
        before = segments[i].rstrip()
        after = segments[i + 1].lstrip()
        separators = segments[i][len(before) :], segments[i + 1].removesuffix(after)
        separator = (
            max(separators, key=lambda whitespace: whitespace.count("\n"))
            if before and after
            else ""
        )
        segments[i : i + 2] = before + separator, after
    return "".join(segments), list(map(tuple, merged))


def remove_repeated_paragraphs(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    rank: Column | None = None,
    report: str = "removed",
) -> DataFrame:
    """Deduplicate paragraphs in ``text`` and list the removed ``(start, end)`` code point spans in ``report``.

    Spans refer to the original text. The first occurrence by ``rank``, ``doc_id`` (nulls last) and offset is kept.
    Null, empty and duplicate-free texts are unchanged; a text containing only duplicates becomes empty. Rows that
    share only an id are separate documents, while rows with the same id and text count as one and get the same
    result. All rows and columns are preserved, except that ``report`` overwrites an existing column of that name.
    Empty input returns an empty DataFrame.
    """
    rank = lit(0) if rank is None else rank
    keyed = docs.select(
        struct("*").alias("row"),
        rank.alias("rank"),
        "doc_id",
        F.hash(rank, "text").alias("version"),
    )

    @returning_memory
    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_UnitHasher(units).of_batch, filter(len, batches))

    texts = keyed.select(*_DOCUMENT_KEY, "row.text").filter(col("text").isNotNull())
    schema = (
        keyed.select(*_DOCUMENT_KEY)
        .schema.toNullable()
        .add("span", "long")
        .add("digest", "long")
    )
    # Limit skew: a digest has at most one row per batch, and known duplicates are partitioned by document key.
    routing_columns = {
        "lost": isnull("digest"),
        "digest": coalesce("digest", xxhash64(*_DOCUMENT_KEY)),
    }
    digest_window = Window.partitionBy("digest").orderBy(
        *map(asc_nulls_last, _DOCUMENT_KEY), "span"
    )
    duplicate_spans = (
        texts.mapInArrow(hash_units, schema)
        .withColumns(routing_columns)
        .withColumn("place", F.rank().over(digest_window))
        .filter(col("lost") | (col("place") > 1))
        .groupBy(struct(*_DOCUMENT_KEY).alias("document"))
        .agg(sort_array(collect_set("span")).alias("spans"))
    )

    affected_text = when(col("spans").isNotNull(), col("row.text"))
    result = apply_row_udf(
        lambda: _remove_spans,
        "text string, removed array<struct<start: int, end: int>>",
        affected_text,
        "spans",
    )
    row = (
        col("row")
        .withField("text", coalesce("cut.text", "row.text"))
        .withField(report, col("cut.removed"))
    )
    return (
        keyed.select("row", struct(*_DOCUMENT_KEY).alias("document"))
        .join(disable_broadcast(duplicate_spans), "document", "left")
        .withColumn("cut", result)
        .select(row.alias("row"))
        .select("row.*")
    )
