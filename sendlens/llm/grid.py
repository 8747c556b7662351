"""Bring every query vector together with every vector of a table, in bounded blocks.

Both sides are dealt into groups of bounded size by a hash of the row.  A cell of the grid is one
group of queries and one group of vectors; each row is sent to the cells of its line.  Spark
joins the two sides by the number of the cell, so neither side passes through one task or
the driver program.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components that one side of a cell holds: 64 MB as doubles.
CELL_COMPONENTS = 8_000_000
# A step within a cell multiplies so many queries with so many vectors.
STEP_QUERIES = 256
STEP_VECTORS = 4096
SCALE = 256


def whole_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """``floor(256 * x)`` of each component, as doubles with one row for each vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).reshape(len(column), width)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products, held at the limits of 64 bits."""
    high = max(1.0, np.abs(queries).max(initial=0)) * max(1.0, np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if high < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    products = np.dot(whole(queries).astype(object), whole(vectors.T).astype(object))
    return np.clip(products, -(2**63), 2**63 - 1).astype(np.int64)


def usable(vector: str) -> F.Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & finite


def meet(queries: DataFrame, vectors: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to every cell: a table of queries and one of vectors of the same width.

    Both tables need the columns ``row`` (a hash of the row), ``width`` and ``vector``.
    """
    spark = queries.sparkSession
    held = lambda side: side.agg(F.sum("width")).first()[0] or 0
    # More groups of vectors than the limit asks for, so that small tables use all cores too.
    down = -(-held(queries) // CELL_COMPONENTS) or 1
    across = -(-held(vectors) // CELL_COMPONENTS) + spark.sparkContext.defaultParallelism
    own = lambda groups: F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = queries.withColumn("line", own(down)).withColumn("column", every(across))
    # New names for the same columns, as both sides may come from one table.
    right = vectors.toDF(*vectors.columns).withColumn("column", own(across)).withColumn("line", every(down))
    cell = ("width", "line", "column")
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(function, schema)
