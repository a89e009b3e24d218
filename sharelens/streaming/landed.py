"""Streaming ingest of landed CSV files.

Landed files arrive as Parquet files of (file_name, line_no, line) rows,
all lines of a landed file in one Parquet file. Each micro-batch is parsed
with the batch parser (each file by its own header) and written to
``<sink>/batch_id=<n>`` and ``<quarantine>/batch_id=<n>``; a replayed batch
overwrites its own folders, so restarts neither lose nor repeat a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sharelens.sources.landed_csv import ingest_landed_csv

LANDED_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_landed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def start_landed_ingest(
    lines: DataFrame, sink: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse each micro-batch of landed lines into sale lines and quarantined lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = ingest_landed_csv(batch)
        rows.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """All batches written to a sink folder, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")
