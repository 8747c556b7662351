"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Links that a task takes before the graph is spread over more tasks than can run at once.  Each
# step has several shuffles, so a small graph in many partitions would mostly write empty files.
TASK_LINKS = 200_000


def _hang_on_smallest(links: DataFrame, larger_side: bool, tasks: int) -> DataFrame:
    """Replace each vertex's links by links to its smallest neighbour.

    With ``larger_side`` the neighbours above the vertex move, else those below and itself.
    """
    if larger_side:
        links = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    vertex, other = "high", "low"
    least = links.groupBy(vertex).agg(F.least(F.min(other), F.first(vertex)).alias("least"))
    joined = links.join(least, vertex)
    if larger_side:
        moved = joined.filter(F.col(other) > F.col(vertex)).select(F.col("least").alias("low"), F.col(other).alias("high"))
    else:
        moved = joined.select(F.col("least").alias("low"), F.col(other).alias("high")).unionByName(
            least.select(F.col("least").alias("low"), F.col(vertex).alias("high"))
        )
    return moved.filter("low < high").coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id in ``links`` (low < high).

    Stars are drawn around the smallest neighbour until nothing moves, which takes about the
    logarithm of the longest path.  A vertex with very many links is first aggregated and
    then joined, so it is never gathered in one task.
    """
    links = materialize(links.select("low", "high").distinct())
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, links.count() // TASK_LINKS)
    links, state = links.coalesce(tasks), None
    while True:
        links = materialize(_hang_on_smallest(_hang_on_smallest(links, True, tasks), False, tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = now
