"""Stream sources, triggers and micro-batch logs."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterflow.session import is_local, local_path, new_run_folder


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and writes its tables."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> StreamRun:
        root = new_run_folder(spark, purpose)
        return cls(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def stream_location(path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream the table at ``path``.

    A table stored as a folder of files is streamed as it is; a table stored as one file
    is streamed from its folder, filtered to that file's name.
    """
    local = local_path(path)
    if is_local(path) and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return folder, name
    return path, None


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files landing at ``path`` as a stream with a fixed schema."""
    folder, name = stream_location(path)
    reader = spark.readStream.schema(schema).format("parquet")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(writer, checkpoint: str, available_now: bool = True):
    """Start a prepared stream writer with its checkpoint folder."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``path/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")
