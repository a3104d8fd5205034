"""Row numbering inside groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.common import materialize_small, stage_table


_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, group: str, order: Sequence[str], out: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order`` (ascending, NULLs first).

    A plain ``row_number`` window sends a whole group to one task. Instead the rows are
    range-partitioned on (group, order) so a hot group spreads over many tasks, sorted
    within partitions, and given increasing ids; that table is written once, because a
    range shuffle samples its bounds and two executions could cut the rows differently.
    A small table of (group, partition) row counts yields each partition's starting
    offset, and a row's number is that offset plus its place inside the partition. Equal
    rows are interchangeable, so the numbering is deterministic up to swapping them.
    """
    keys = [group, *order]
    # The last key spreads equal rows over partitions.
    bounds = [*keys, F.monotonically_increasing_id()]
    ranged = df.repartitionByRange(partitions, *bounds) if partitions else df.repartitionByRange(*bounds)
    with_id = ranged.sortWithinPartitions(*keys).withColumn("_rid", F.monotonically_increasing_id())
    stored = stage_table(with_id.withColumn("_part", F.shiftright(F.col("_rid"), _PARTITION_SHIFT)), "row-numbers")
    pieces = stored.groupBy(group, "_part").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (group, partition) pair; materialised once and broadcast when proven small.
    offsets = materialize_small(offsets.select(group, "_part", "_first", "_offset"))
    joined = stored.join(offsets, [group, "_part"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint")).drop(
        "_rid", "_part", "_first", "_offset"
    )
