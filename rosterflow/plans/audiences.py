"""Audience creation and member loading queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import audiences as ops
from rosterflow.operators.common import materialize_small, stage_table, temporary_tables
from rosterflow.operators.dedup import dedup_segments_by_size
from rosterflow.operators.members import upsert_into_audiences
from rosterflow.operators.operations import batch_ids, load_operations, nested_members
from rosterflow.schemas import DEFAULT_TEMPLATE_NAME, MEMBER_COLUMNS
from rosterflow.sources.files import write_registry
from rosterflow.sources.tables import Tables

# Seed of the new audience ids when the caller gives none; ids depend only on it and the position.
DEFAULT_ID_SEED = "rosterflow"


def template_fields(spark: SparkSession, data_dir: str, template_name: str = DEFAULT_TEMPLATE_NAME) -> DataFrame:
    """The template's merge fields a new audience copies."""
    t = Tables(spark, data_dir)
    return ops.template_fields(t.audiences, t.merge_fields, template_name).select("tag", "name", "type", "public")


def add_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text merge field per member tag on every audience."""
    return ops.add_text_fields(Tables(spark, data_dir).audiences)


def create_audiences_from_template(spark: SparkSession, data_dir: str,
                                   template_name: str = DEFAULT_TEMPLATE_NAME,
                                   seed: str = DEFAULT_ID_SEED) -> DataFrame:
    """One new audience per manifest segment row, settings copied from the template."""
    t = Tables(spark, data_dir)
    return ops.create_audiences(t.manifest, t.audiences, t.merge_fields, template_name, seed)


def parse_audience_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The created-audience registry as (line_no, list_id, name)."""
    return ops.parse_audience_registry(Tables(spark, data_dir).audience_registry)


def route_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest segment rows paired with registry audiences by position."""
    t = Tables(spark, data_dir)
    return ops.route_members(t.manifest, t.audience_registry)


def load_members_to_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-member requests for every deduplicated row, into its routed audience."""
    t = Tables(spark, data_dir)
    routes = ops.route_members(t.manifest, t.audience_registry)
    kept = dedup_segments_by_size(t.manifest, t.segment_rows)
    return load_operations(kept, routes).select("list_id", "segment_id", "method", "path", "body")


def load_members_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated segment added at once to its routed audience's member snapshot.

    Applies the load step to snapshots instead of emitting requests: each kept row goes to
    the audience its manifest position routes it to; an id new to the audience is added from
    its first row (by manifest position, then member columns), and every other row is
    rejected, as the service refuses a second member with the same e-mail. The current
    members of the routed audiences (latest row per member) are kept unchanged. Columns:
    list_id, member_id, email_address, status, pos, segment_id, source.
    """
    t = Tables(spark, data_dir)
    routes = materialize_small(ops.route_members(t.manifest, t.audience_registry))
    kept = dedup_segments_by_size(t.manifest, t.segment_rows)
    incoming = kept.join(routes.select("pos", "segment_id", "list_id"), "segment_id")
    members = t.audience_members.join(routes.select("list_id").distinct(), "list_id", "left_semi")
    return upsert_into_audiences(members, incoming, MEMBER_COLUMNS, order=("pos", "segment_id"))


@temporary_tables()
def run_load_members_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the routed audiences' new member snapshot (``snapshot``) and the ``rejects``.

    The result is staged once, so both tables come from one run of the dedup and upsert.
    """
    out = out_dir.rstrip("/")
    paths = {"snapshot": f"{out}/snapshot", "rejects": f"{out}/rejects"}
    result = stage_table(load_members_snapshot(spark, data_dir), "load-snapshot")
    result.where(F.col("source") != "rejected").drop("pos", "segment_id").write.mode("overwrite").partitionBy(
        "list_id").parquet(paths["snapshot"])
    result.where(F.col("source") == "rejected").write.mode("overwrite").parquet(paths["rejects"])
    return paths


def write_new_audiences(manifest: DataFrame, audiences: DataFrame, merge_fields: DataFrame, out_dir: str,
                        template_name: str = DEFAULT_TEMPLATE_NAME, seed: str = DEFAULT_ID_SEED) -> dict[str, str]:
    """Create an audience per manifest segment; writes ``audiences``, ``merge_fields`` and ``registry``.

    The new audiences table holds the existing audiences plus the created ones; the registry
    is a text file with a header line and one '<list_id>  <name>' line per new audience.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("audiences", "merge_fields", "registry")}
    created = ops.create_audiences(manifest, audiences, merge_fields, template_name, seed)
    new_rows = created.withColumn("date_created", F.current_timestamp()).select(*audiences.columns)
    audiences.unionByName(new_rows).write.mode("overwrite").parquet(paths["audiences"])
    ops.new_audience_fields(created, audiences, merge_fields, template_name).write.mode("overwrite").parquet(
        paths["merge_fields"])
    write_registry(ops.registry_lines(created), paths["registry"])
    return paths


def run_create_audiences(spark: SparkSession, data_dir: str, out_dir: str,
                         template_name: str = DEFAULT_TEMPLATE_NAME, seed: str = DEFAULT_ID_SEED) -> dict[str, str]:
    """Create the manifest's audiences from the template, as ``write_new_audiences`` does."""
    t = Tables(spark, data_dir)
    return write_new_audiences(t.manifest, t.audiences, t.merge_fields, out_dir.rstrip("/"), template_name, seed)


@temporary_tables()
def run_load_members(spark: SparkSession, data_dir: str, out_dir: str, run_id: str) -> dict[str, str]:
    """Load deduplicated segments into their routed audiences.

    Fails before writing anything when the registry is short. Writes ``members`` (nested
    member JSON, partitioned by list_id) and ``operations`` (the outbox, partitioned by
    batch_id, one batch per audience). An empty segment yields no rows and so no batch.
    """
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    paths = {"members": f"{out}/members", "operations": f"{out}/operations"}
    routes = materialize_small(ops.route_members(t.manifest, t.audience_registry))
    # Deduplicate once; the outbox and the member files are both written from this copy.
    kept = stage_table(dedup_segments_by_size(t.manifest, t.segment_rows), "load-kept")
    ops_df = batch_ids(load_operations(kept, routes), run_id)
    nested = kept.join(routes.select("segment_id", "list_id"), "segment_id")
    nested_members(nested, MEMBER_COLUMNS, keep=("list_id",)).hint("rebalance", "list_id").write.mode(
        "overwrite").partitionBy("list_id").json(paths["members"])
    ops_df.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").json(paths["operations"])
    return paths
