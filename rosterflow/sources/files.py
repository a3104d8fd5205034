"""Files as the service's tools leave them: manifests, segment CSVs, JSON listings and pages.

CSV traps handled here: a multi-file CSV scan binds columns by position, so files are
grouped by header line and each group is read with its own header; doubled quotes need
``escape='"'``; a BOM is stripped by the reader; file names in ``_metadata`` are
percent-encoded (but '+' is not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the hand-made manifests, by manifest kind.
MANIFEST_HEADERS = {
    "segment": ("Segment id", "Segment Name", "List Name"),
    "fitment": ("Fitment id", "Fitment Name", None),
}

_READ_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false", "mode": "FAILFAST"}
_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def file_name_of_row() -> F.Column:
    """The source file name of each scanned row, percent-decoding undone ('+' kept)."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def scan_manifest_csv(spark: SparkSession, path: str, kind: str = "segment") -> DataFrame:
    """A manifest CSV as (pos, segment_id, segment_name, list_name, kind), ids kept as typed.

    Position is the data line number, taken by reading the small file whole, so manifest
    order survives any later shuffle.
    """
    id_col, name_col, list_col = MANIFEST_HEADERS[kind]
    text = spark.read.text(path, wholetext=True)
    lines = text.select(
        F.posexplode(F.split(F.regexp_replace("value", "^\ufeff", ""), "\r?\n")).alias("pos", "line")
    )
    header = [c.strip() for c in spark.read.options(**_READ_OPTIONS).csv(path).columns]
    wanted = [id_col, name_col] + ([list_col] if list_col else [])
    missing = [c for c in wanted if c not in header]
    if missing:
        raise ValueError(f"manifest {path} lacks columns {missing}")
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    rows = lines.where((F.col("pos") > 0) & (F.col("line") != "")).select(
        "pos", F.from_csv("line", schema, {"escape": '"'}).alias("r")
    )

    def field(name):
        return F.col(f"r.c{header.index(name)}") if name else F.lit(None).cast("string")

    return rows.select(
        F.col("pos").cast("bigint").alias("pos"), field(id_col).alias("segment_id"),
        field(name_col).alias("segment_name"), field(list_col).alias("list_name"), F.lit(kind).alias("kind"),
    )


def _uri_to_path(uri: str) -> F.Column:
    """A scanned file's URI as a path string the readers accept ('+' kept)."""
    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Per CSV file under ``path``: ``(path, file, header, multi_line)``.

    One splittable scan of the text, never a whole file in memory. ``header`` is the file's
    first non-blank line (BOM removed), as the CSV reader skips blank lines. ``multi_line``
    says whether a quoted value in the file holds a line break: that is so exactly when some
    line has an odd number of double quotes, since quotes inside a value are doubled. Only such files need the one-task-per-file multi-line
    CSV read. The header is the first line of the split that starts the file; it comes from the
    same pass, so it does not matter how Spark packs the splits.
    """
    from rosterflow.operators.common import materialize_small

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_uri"),
        (F.col("_metadata.file_block_start") == 0).alias("_head_split"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.when(F.col("_head_split") & (F.trim("value") != ""), F.struct("_seq", "value"))
    facts = materialize_small(lines.groupBy("_uri").agg(
        F.min(first)["value"].alias("value"), F.max(quotes % 2 == 1).alias("multi_line")))
    return facts.where(F.col("value").isNotNull()).select(
        _uri_to_path("_uri").alias("path"),
        F.substring_index(_uri_to_path("_uri"), "/", -1).alias("file"),
        F.regexp_replace("value", "^\ufeff", "").alias("header"),
        "multi_line",
    )


def scan_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, position, column) of every CSV file's header line, BOM removed."""
    return csv_files(spark, path).select(
        "file", F.posexplode(F.split("header", ",")).alias("position", "column")
    ).select("file", F.col("position").cast("bigint"), F.regexp_replace("column", '^"|"$', "").alias("column"))


class HiddenCsvFilesError(ValueError):
    """CSV files that Spark's file sources would skip without notice."""


def hidden_csv_files(spark: SparkSession, path: str) -> list[str]:
    """CSV files at ``path`` (a folder or a glob) whose names start with '_' or '.'.

    Spark's file sources skip such names, so their rows would be lost without notice. They
    are found with the Hadoop file system listing, which does not skip them; where the
    session has no JVM gateway (a remote client) nothing can be listed and none are reported.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None) if hasattr(spark, "sparkContext") else None
    if jvm is None:
        return []
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(pattern) or []:
        children = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        for child in children:
            name = child.getPath().getName()
            if child.isFile() and name.endswith(".csv") and name.startswith(("_", ".")):
                found.append(child.getPath().toString())
    return sorted(found)


def header_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], dict[bool, list[str]]]:
    """Files grouped by their header columns, then by whether they need a multi-line read.

    Raises ``HiddenCsvFilesError`` when CSV files at ``path`` have names Spark skips. Only
    one row per file reaches the Spark driver.
    """
    hidden = hidden_csv_files(spark, path)
    if hidden:
        raise HiddenCsvFilesError(f"Spark cannot read CSV files named with a leading '_' or '.': {hidden}; "
                                  "rename them")
    layouts: dict[tuple[str, ...], dict[bool, list[str]]] = {}
    for row in csv_files(spark, path).collect():
        columns = tuple(c.removeprefix('"').removesuffix('"') for c in row["header"].split(","))
        layouts.setdefault(columns, {}).setdefault(bool(row["multi_line"]), []).append(row["path"])
    return layouts


def scan_segment_csv(spark: SparkSession, files: Sequence[str] | str, upload: bool = False,
                     multi_line: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Member CSVs with one header layout as strings, with ``segment_name`` from the file stem.

    Blank is NULL; with ``upload`` spaces after delimiters are skipped and blanks become ''.
    ``multi_line`` allows line breaks inside quoted values; it reads each file in one task,
    so it is for files that hold such values. With ``columns`` (the files' header, as found
    by ``header_layouts``) the header line is skipped and those names are used.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if columns is not None:
        reader = reader.option("enforceSchema", "true").schema(
            ", ".join(f"`{c.replace('`', '``')}` string" for c in columns))
    if upload:
        reader = reader.option("ignoreLeadingWhiteSpace", "true")
    df = reader.csv(list(files) if not isinstance(files, str) else files)
    data_cols = df.columns
    out = df.select(F.regexp_replace(file_name_of_row(), r"\.csv$", "").alias("segment_name"), *data_cols)
    if upload:
        out = out.na.fill("", subset=data_cols)
    return out


def union_segment_csvs(spark: SparkSession, path: str, upload: bool = False,
                       multi_line: bool | None = None) -> DataFrame:
    """All member CSVs under ``path``, aligned by column name whatever their column order.

    Each header layout is read on its own, then the groups are unioned by name; a column
    a file lacks is NULL and repeats are kept. By default only files holding a quoted line
    break are read whole in one task each; the rest are split across tasks. ``multi_line``
    True or False forces one way for every file.
    """
    return union_layouts(spark, header_layouts(spark, path), upload, multi_line)


def union_layouts(spark: SparkSession, layouts: dict[tuple[str, ...], dict[bool, list[str]]],
                  upload: bool = False, multi_line: bool | None = None) -> DataFrame:
    """The files of ``header_layouts`` read group by group and unioned by column name."""
    parts = []
    for columns, by_mode in layouts.items():
        for needs_multi_line, group in by_mode.items():
            mode = needs_multi_line if multi_line is None else multi_line
            parts.append(scan_segment_csv(spark, group, upload, mode, columns))
    if not parts:
        raise ValueError("no CSV files to read")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def layout_report(spark: SparkSession, layouts: dict[tuple[str, ...], dict[bool, list[str]]]) -> DataFrame:
    """One row per file of ``header_layouts``: ``file``, ``columns`` and ``multi_line``."""
    rows = [(p.rsplit("/", 1)[-1], list(columns), needs)
            for columns, by_mode in layouts.items() for needs, group in by_mode.items() for p in group]
    return spark.createDataFrame(rows, "file string, columns array<string>, multi_line boolean")


def layout_file_names(layouts: dict[tuple[str, ...], dict[bool, list[str]]]) -> set[str]:
    """File names (last path element) of every file in ``header_layouts``."""
    return {p.rsplit("/", 1)[-1] for by_mode in layouts.values() for group in by_mode.values() for p in group}


def sink_segment_csv(df: DataFrame, path: str, partition_col: str = "segment_name",
                     columns: Sequence[str] | None = None) -> None:
    """One CSV folder per segment: header, values untrimmed, quotes doubled, overwrite."""
    cols = list(columns) if columns else [c for c in df.columns if c != partition_col]
    (df.select(partition_col, *cols).hint("rebalance", partition_col).write.mode("overwrite")
     .options(**_WRITE_OPTIONS).partitionBy(partition_col).csv(path))


def sink_page_csv(df: DataFrame, path: str, columns: Sequence[str], segment_col: str = "segment_name",
                  page_col: str = "page_no", order_col: str | None = None) -> None:
    """One CSV per (segment, page) in the given column order; other pages under ``path`` stay."""
    order = [order_col] if order_col else []
    pages = df.repartition(segment_col, page_col).sortWithinPartitions(segment_col, page_col, *order)
    (pages.select(segment_col, page_col, *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**_WRITE_OPTIONS).partitionBy(segment_col, page_col).csv(path))


def read_page_csv(spark: SparkSession, path: str, columns: Sequence[str], folders: str) -> DataFrame:
    """The CSVs of ``sink_page_csv`` with ``columns``; ``folders`` has the names and types of their folders."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.options(**_READ_OPTIONS).option("multiLine", "true").schema(f"{schema}, {folders}").csv(path)


def sink_ordered_csv(df: DataFrame, path: str, columns: Sequence[str], folders: Sequence[str], order: Sequence[str]) -> None:
    """One CSV folder per value of ``folders``, its files and rows in ``order``; other folders stay.

    Rows are dealt by range, so a large folder is written by several tasks.
    """
    ordered = df.repartitionByRange(*folders, *order).sortWithinPartitions(*folders, *order)
    (ordered.select(*folders, *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**_WRITE_OPTIONS).partitionBy(*folders).csv(path))


def sink_member_json(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Nested members as JSON Lines, optionally one folder per audience."""
    writer = df.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.json(path)


MEMBER_JSON_SCHEMA = "email_address string, status string, merge_fields map<string,string>"


def read_member_json(spark: SparkSession, path: str, array_files: bool = False) -> DataFrame:
    """Nested members back from JSON Lines, or from files that each hold one JSON array."""
    if array_files:
        raw = spark.read.text(path, wholetext=True)
        element = "array<struct<email_address:string,status:string,merge_fields:map<string,string>>>"
        return raw.select(F.explode(F.from_json("value", element)).alias("m")).select("m.*")
    return spark.read.schema(MEMBER_JSON_SCHEMA).json(path)


def write_registry(lines: DataFrame, path: str) -> None:
    """The audience registry as one text file, lines in ``line_no`` order."""
    lines.orderBy("line_no").coalesce(1).select("line").write.mode("overwrite").text(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """A registry text file back as (line_no, line); read whole because order is its meaning."""
    raw = spark.read.text(path, wholetext=True)
    lines = raw.select(F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("line_no", "line"))
    return lines.select(F.col("line_no").cast("bigint"), "line")


def write_outbox(ops: DataFrame, path: str) -> None:
    """Operations as JSON, one folder per batch id."""
    ops.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").json(path)


AUDIENCE_LISTING_SCHEMA = (
    "lists array<struct<id:string,name:string,contact:map<string,string>,"
    "campaign_defaults:map<string,string>,permission_reminder:string,email_type_option:boolean>>"
)
SEGMENT_LISTING_SCHEMA = "list_id string, segments array<struct<id:bigint,name:string,member_count:bigint>>"
BATCH_LISTING_SCHEMA = (
    "batches array<struct<id:string,status:string,total_operations:bigint,finished_operations:bigint,"
    "errored_operations:bigint,submitted_at:string,completed_at:string,response_body_url:string>>"
)


def scan_audiences_json(spark: SparkSession, path: str, fields: Sequence[str] = ("list_id", "name")) -> DataFrame:
    """Audience listings (``{"lists": [...]}``) as rows projected to ``fields``."""
    lists = spark.read.schema(AUDIENCE_LISTING_SCHEMA).json(path).select(F.inline("lists"))
    return lists.withColumnRenamed("id", "list_id").select(*fields)


def scan_segments_json(spark: SparkSession, path: str, list_id: str | None = None) -> DataFrame:
    """Segment listings (``{"list_id": ..., "segments": [...]}``) as catalog rows."""
    listing = spark.read.schema(SEGMENT_LISTING_SCHEMA).json(path)
    if list_id is not None:
        listing = listing.where(F.col("list_id") == list_id)
    return listing.select("list_id", F.inline("segments")).select(
        F.col("id").alias("segment_id"), "list_id", "name", "member_count"
    )


def scan_batches_json(spark: SparkSession, path: str) -> DataFrame:
    """Batch listings (``{"batches": [...]}``) with their eight status fields, times parsed."""
    batches = spark.read.schema(BATCH_LISTING_SCHEMA).json(path).select(F.inline("batches"))
    return batches.select(
        F.col("id").alias("batch_id"), "status", "total_operations", "finished_operations", "errored_operations",
        F.try_to_timestamp("submitted_at").alias("submitted_at"),
        F.try_to_timestamp("completed_at").alias("completed_at"), "response_body_url",
    )


PAGE_FILE_SCHEMA = (
    "list_id string, segment_id bigint, page_no bigint, page_offset bigint, page_count bigint, landed_at timestamp, "
    "members array<struct<id:string,email_address:string,status:string,merge_fields:map<string,string>>>"
)


def scan_member_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed page responses stored as JSON, one page object per line, as the member_pages table."""
    return spark.read.schema(PAGE_FILE_SCHEMA).json(path)



def segment_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Size on disk of each member CSV under ``path``: (segment_name, size_bytes).

    Only file metadata is selected, so the binaryFile source does not read the contents.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    name = F.url_decode(F.replace(F.substring_index(F.col("path"), "/", -1), F.lit("+"), F.lit("%2B")))
    return files.select(F.regexp_replace(name, r"\.csv$", "").alias("segment_name"),
                        F.col("length").cast("bigint").alias("size_bytes"))
