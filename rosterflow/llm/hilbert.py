"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into ranges of about equal row counts, which makes every row a cell of a
small grid. Rows are sorted by the position of their cell on a Hilbert curve and cut into runs
of equal length. Neighbours on the curve are neighbours in every column, so a shard spans a
narrow range of each, and readers that filter on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.common import bounded_broadcast, stage_table, temporary_tables

SHARDS = 40
BITS = 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, coordinates below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    # Undo the rotations and reflections of each level, from the coarsest to the finest.
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for d in range(dims):
            flip = (x[d] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[d]) & lower)
            x[0] ^= np.where(flip, lower, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | (x[d] >> level & 1)
    return index


def range_bounds(docs: DataFrame, dimensions: Sequence[str], ranges: int) -> dict[str, list]:
    """For each dimension the values that end all but the last of ``ranges`` with about equal row counts.

    Every row with a value counts. The distinct values are counted and put in order over many
    tasks, so a column may hold as many of them as there are rows.
    """
    values = docs.groupingSets([[d] for d in dimensions], *dimensions).agg(
        F.grouping_id().alias("_dimension"), F.count("*").alias("_n")).dropna("all", subset=list(dimensions))
    ranged = values.repartitionByRange("_dimension", *dimensions).withColumn("_part", F.spark_partition_id())
    with temporary_tables():
        # Written once: a range shuffle that ran twice could cut the values at other places.
        stored = stage_table(ranged, "value-counts")
        whole = Window.partitionBy("_dimension")
        before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        parts = stored.groupBy("_dimension", "_part").agg(F.sum("_n").alias("_rows")).select(
            "_dimension", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
            F.sum("_rows").over(whole).alias("_total"))
        inside = Window.partitionBy("_dimension", "_part").orderBy(*dimensions)
        counted = stored.withColumn("_inside", F.sum("_n").over(inside)).join(parts, ["_dimension", "_part"])
        # A value ends the ranges whose last row it holds: several if it is frequent.
        ends = counted.withColumn("_last", F.col("_before") + F.col("_inside")).withColumn("_ends", F.expr(
            f"least(_last * {ranges} div _total, {ranges - 1}) - (_last - _n) * {ranges} div _total"))
        found = sorted(ends.where("_ends > 0").select(*dimensions, "_last", "_ends").collect(), key=lambda r: r["_last"])
    return {d: [r[d] for r in found if r[d] is not None for _ in range(r["_ends"])] for d in dimensions}


def curve_position(docs: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> Column:
    """Expression for a row's place on the curve; NULLs count as the lowest value."""
    bounds = range_bounds(docs, dimensions, 1 << bits)
    cells = []
    for d in dimensions:
        # A frequent value repeats as a bound, so columns with few values spread over the grid too.
        above = [F.when(F.col(d) > b, 1).otherwise(0) for b in bounds[d]]
        cells.append(sum(above, F.lit(0)).cast("int"))

    @F.arrow_udf("long")
    def position(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([c.to_numpy() for c in columns], axis=1), bits))

    return position(*cells)


def shard_documents(docs: DataFrame, dimensions: Sequence[str] = ("lang", "source", "size"), shards: int = SHARDS,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Put each row of ``docs`` (doc_id, text and ``dimensions``) into one of ``shards``.

    Shard sizes differ by one row at most; ``slot`` numbers the rows of a shard from 0 along
    the curve. ``size`` is the text's UTF-8 bytes plus 16 and can be a dimension. Ties on the
    curve are ordered by text, so copies stay together, then by ``doc_id``; repeated rows take
    neighbouring slots. NULL texts count as empty. ``carry`` names further columns to keep.
    """
    text = F.coalesce("text", F.lit(""))
    names = [d for d in dict.fromkeys([*dimensions, *carry]) if d != "size"]
    rows = docs.select("doc_id", *names, (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    order = ["_curve", "text_crc32", "doc_id"]
    placed = rows.withColumn("_curve", curve_position(rows, dimensions))
    ranged = placed.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    # Written once: a range shuffle that ran twice could cut the rows at other places.
    stored = stage_table(ranged.withColumn("_id", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("_id", 33)
    parts = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    total = stored.count()
    rank = F.col("_before") + F.col("_id") - F.col("_first")
    shard, slot = shard_and_slot(total, shards)
    return (
        stored.withColumn("_part", part).join(bounded_broadcast(parts), "_part").withColumn("_rank", rank)
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.alias("shard"), slot.alias("slot"),
                F.lit(None).cast("int").alias("grown_shard"), *names)
    )


def shard_and_slot(total: int, shards: int) -> tuple[Column, Column]:
    """Shard of the row numbered ``_rank``, from 0, among ``total``, and its place in the shard."""
    shard = f"(_rank * {shards}L) div {max(total, 1)}L"
    return F.expr(shard).cast("int"), F.expr(f"_rank - ({shard} * {total}L + {shards - 1}L) div {shards}L")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, each in curve order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
