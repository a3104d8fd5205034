"""Helpers shared by the operators: bounded broadcasts and skew-safe row expansion."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table (manifest, catalog, priorities) may have to be
# broadcast to every task. Beyond it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000

# Copies of one row produced by a single task when counts are expanded back into rows.
EXPANSION_CHUNK = 100_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows; reads no more than ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven below ``limit``, else as is."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


# Rows of a derived lookup table (one row per segment, per audience, ...) that may be held
# as a local table in the plan; a larger one is checkpointed instead.
LOCAL_ROW_LIMIT = 10_000


def materialize_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute a small derived table once and cut its lineage.

    At most ``LOCAL_ROW_LIMIT + 1`` rows are fetched in one job; when the table fits, it
    becomes a local table in the plan (broadcast for free, never recomputed). Otherwise it
    is written to the session's checkpoint folder and broadcast only when its row count is
    within ``limit``. A cluster without that folder is refused at any size, so that a job
    doesn't begin to fail as its tables grow.
    """
    from rosterflow.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    head = df.limit(LOCAL_ROW_LIMIT + 1).toArrow()
    if head.num_rows <= LOCAL_ROW_LIMIT:
        return F.broadcast(spark.createDataFrame(head, df.schema))
    return bounded_broadcast(df.checkpoint(eager=True), limit)


# Tables staged since the innermost ``temporary_tables`` began; None outside of any.
_staged: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("staged", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``stage_table`` writes inside, on leaving.

    For jobs that write their results before they end; also works as a decorator. A result
    that is returned unwritten still reads its staged tables, so it belongs outside.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _staged.set(made)
    try:
        yield
    finally:
        _staged.reset(token)
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where a result feeds two later branches and both must see exactly the same rows
    (for example ids assigned after a sampled range shuffle): the branches read the written
    table instead of each recomputing it, and a lost executor re-reads files instead of
    re-running the lineage. ``temporary_tables`` deletes what was staged inside it.
    """
    from rosterflow.session import new_run_folder

    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    made = _staged.get()
    if made is not None:
        made.append((spark, path))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 right_keys: Sequence[str] | None = None) -> Column:
    """Join condition equating ``keys`` with NULL equal to NULL."""
    right_keys = right_keys or keys
    cond = None
    for lk, rk in zip(keys, right_keys):
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """One row per unit of ``count_col``: a row with count c becomes c rows.

    A hot row with a huge count is first cut into chunks of at most ``chunk`` copies and the
    chunks are rebalanced across tasks, so no single task writes all copies of one group.
    """
    chunks = (
        df.where(F.col(count_col) > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("int"))))
        .withColumn("_n", F.least(F.lit(chunk), F.col(count_col) - F.col("_chunk").cast("bigint") * chunk).cast("int"))
        .hint("rebalance")
    )
    return (
        chunks.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_n"))))
        .drop("_chunk", "_n", "_one", count_col)
    )
