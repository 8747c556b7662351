"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text that one step of a task holds as Python objects at a time.  Small steps stay in the
# processor's cache and leave little memory behind.  A single longer text is
# still processed whole, as a step of its own.
STEP_BYTES = 2_000_000


_caches: list[Callable[[], None]] = []


def free_after_use(clear: Callable[[], None]) -> None:
    """Have ``clear`` called once a worker process that remembers things goes on to other work.

    Spark keeps its worker processes, and with them all they remember, from one job to the next.
    """
    _caches.append(clear)


def free_caches() -> None:
    for clear in _caches:
        clear()
    pa.default_memory_pool().release_unused()


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose values in ``column`` hold about ``limit`` bytes each."""
    values = batch.column(column)
    start = held = 0
    for i, size in enumerate(pc.binary_length(values).fill_null(0).to_pylist()):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_batches(
    df: DataFrame, schema: T.StructType | str, function: Callable[[pa.RecordBatch], dict], column: str
) -> DataFrame:
    """Apply ``function`` to slices of each Arrow batch; it returns a dict of result columns."""
    spark_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches):
        free_caches()
        arrow = to_arrow_schema(spark_schema)
        for batch in batches:
            for part in steps(batch, column):
                out = function(part)
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v := out[f.name], pa.Array) else pa.array(v, f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, spark_schema)
