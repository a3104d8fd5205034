"""New audiences from a template, their merge fields, and the created-audience registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import parse_long
from rosterflow.operators.catalog import TEMPLATE_SETTINGS, audience_id_by_name
from rosterflow.operators.common import bounded_broadcast
from rosterflow.schemas import TAGS, TEMPLATE_EXCLUDED_TAGS

REGISTRY_HEADER = "# id  name"


def template_fields(audiences: DataFrame, merge_fields: DataFrame, template_name: str) -> DataFrame:
    """The template's merge fields except exactly FNAME and LNAME, each made public.

    The template is the audience with exactly this name (the smallest id if several).
    """
    template_id = audience_id_by_name(audiences, template_name)
    return (
        merge_fields.where(F.col("list_id") == template_id)
        .where(~F.col("tag").isin(*TEMPLATE_EXCLUDED_TAGS))
        .select("tag", "name", "type", F.lit(True).alias("public"), "display_order")
    )


def add_text_fields(audiences: DataFrame, tags: Sequence[str] = TAGS) -> DataFrame:
    """One text merge field per tag on every audience, named after the tag in lower case."""
    return audiences.select("list_id", F.explode(F.array(*[F.lit(t) for t in tags])).alias("tag")).select(
        "list_id", "tag", F.lower("tag").alias("name"), F.lit("text").alias("type")
    )


def _candidate_id(seed: str, attempt: int) -> F.Column:
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.lit(str(attempt)), F.col("pos").cast("string")), 256)
    return F.substring(digest, 1, 10)


def new_audience_ids(rows: DataFrame, existing: DataFrame, seed: str, max_attempts: int = 16) -> DataFrame:
    """Give each row (keyed by ``pos``) a new 10-hex-character list_id.

    Ids are hashed from ``seed`` and the row's position; any id that clashes with an
    existing audience or another new one is drawn again with the next attempt number.
    """
    taken = existing.select("list_id")
    ids = rows.select("pos").withColumn("list_id", _candidate_id(seed, 0))
    for attempt in range(1, max_attempts + 1):
        dup = ids.groupBy("list_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("list_id")
        clash = ids.join(taken, "list_id", "left_semi").unionByName(ids.join(dup, "list_id", "left_semi"))
        bad = clash.select("pos").distinct()
        if bad.limit(1).count() == 0:
            return ids
        redo = ids.join(bad, "pos", "left_semi").withColumn("list_id", _candidate_id(seed, attempt))
        ids = ids.join(bad, "pos", "left_anti").unionByName(redo)
    raise RuntimeError("could not draw distinct audience ids")


def create_audiences(manifest: DataFrame, audiences: DataFrame, merge_fields: DataFrame,
                     template_name: str, seed: str) -> DataFrame:
    """One new audience per manifest segment row with a list name, copying the template.

    Every manifest row meets the template through an equi-join on the template's id,
    never a cross join. The template is one row (audience ids are unique) and its tag
    list one aggregated row, so broadcasting both is bounded.
    """
    template_id = audience_id_by_name(audiences, template_name)
    template = audiences.where(F.col("list_id") == template_id).select(
        F.col("list_id").alias("_template"), *TEMPLATE_SETTINGS
    )
    fields = template_fields(audiences, merge_fields, template_name)
    tags = fields.agg(
        F.array_sort(F.collect_list(F.struct("display_order", "tag"))).alias("_f")
    ).select(F.lit(template_id).alias("_template"), F.transform("_f", lambda f: f["tag"]).alias("field_tags"))
    wanted = manifest.where((F.col("kind") == "segment") & F.col("list_name").isNotNull()).select(
        "pos", F.col("list_name").alias("name"), F.lit(template_id).alias("_template")
    )
    ids = new_audience_ids(wanted, audiences, seed)
    return (
        wanted.join(ids, "pos")
        .join(F.broadcast(template), "_template")
        .join(F.broadcast(tags), "_template", "left")
        .select("pos", "list_id", "name", *TEMPLATE_SETTINGS,
                F.coalesce("field_tags", F.array().cast("array<string>")).alias("field_tags"))
    )


def new_audience_fields(created: DataFrame, audiences: DataFrame, merge_fields: DataFrame,
                        template_name: str) -> DataFrame:
    """The template's copied merge fields on every new audience (name, type, tag, public)."""
    fields = template_fields(audiences, merge_fields, template_name).withColumn("_template", F.lit(1))
    return (
        created.select("list_id", F.lit(1).alias("_template"))
        .join(bounded_broadcast(fields), "_template")
        .select("list_id", "tag", "name", "type", "public")
    )


def registry_lines(created: DataFrame) -> DataFrame:
    """The registry text: a header line, then '<list_id>  <name>' per audience in position order."""
    w = Window.orderBy("pos")
    body = created.select(F.row_number().over(w).cast("bigint").alias("line_no"),
                          F.concat_ws("  ", "list_id", "name").alias("line"))
    header = created.sparkSession.createDataFrame([(0, REGISTRY_HEADER)], "line_no bigint, line string")
    return header.unionByName(body)


def parse_audience_registry(registry: DataFrame) -> DataFrame:
    """Registry data lines as (line_no, list_id, name): id before the first space, name after two."""
    data = registry.where(~F.col("line").startswith("#"))
    first_space = F.instr(F.col("line"), " ")
    return data.select(
        "line_no",
        F.substring_index("line", " ", 1).alias("list_id"),
        F.when(first_space > 0, F.expr("substr(line, instr(line, ' ') + 2)")).alias("name"),
    )


class ShortRegistryError(ValueError):
    """The registry lists fewer audiences than the manifest lists segments."""


def route_members(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Pair the k-th manifest segment row with the k-th registry audience: by position, never name.

    Raises ``ShortRegistryError`` when the registry has fewer data lines than the manifest
    has segment rows. Both numberings see one small table in one task.
    """
    lines = parse_audience_registry(registry).withColumn(
        "_k", F.row_number().over(Window.orderBy("line_no"))
    )
    rows = manifest.where(F.col("kind") == "segment").select(
        "pos", parse_long("segment_id").alias("segment_id")
    ).withColumn("_k", F.row_number().over(Window.orderBy("pos")))
    n_rows = rows.count()
    n_lines = lines.count()
    if n_lines < n_rows:
        raise ShortRegistryError(f"registry has {n_lines} audiences for {n_rows} manifest segments")
    return rows.join(lines, "_k").select("pos", "segment_id", "list_id", F.col("name").alias("list_name"))
