"""Helpers for running Python UDFs on Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of bytes of a batch to convert to Python objects at once.
SLICE_BYTES = 1 << 21


def slices[Batch: (pa.Array, pa.RecordBatch)](
    batch: Batch, max_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from slices(batch.slice(0, len(batch) // 2), max_bytes)
        yield from slices(batch.slice(len(batch) // 2), max_bytes)


def returning_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Release unused Arrow memory when ``task`` finishes. Reused workers would otherwise retain their peak memory."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def apply_batch_udf(
    setup: Callable[[], Callable],
    return_type: str,
    input_col: Column | str,
    max_bytes: int,
) -> Column:
    """Apply an Arrow UDF to a column. ``setup`` runs once per task and returns an array-to-array function."""

    @returning_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or setup()
            yield from map(batch_fn, slices(batch, max_bytes))

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in filters.
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_col)


def apply_row_udf(
    setup: Callable[[], Callable], return_type: str, *input_cols: Column | str
) -> Column:
    """Like ``apply_batch_udf``, but ``setup`` returns a function that is called once per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_batch_fn() -> Callable[[pa.StructArray], pa.Array]:
        row_fn = setup()
        return lambda rows: pa.array(
            list(map(row_fn, *[field.to_pylist() for field in rows.flatten()])),
            arrow_type,
        )

    return apply_batch_udf(make_batch_fn, return_type, struct(*input_cols), SLICE_BYTES)


def rows_to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples in schema field order."""
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))


class BoundedCache(dict):
    """Memoisation cache for a function of short strings. Clears when full and never caches long keys."""

    def __init__(
        self, function: Callable, capacity: int = 300_000, max_key_length: int = 64
    ):
        self.function = function
        self.capacity = capacity
        self.longest_key = max_key_length

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
