"""Ingesting CSV exports as a stream.

Parsing an export is local to its row, so the stream applies exactly the batch
transformation to each micro-batch. Typed rows and quarantined files go to two
append-only Parquet sinks, each with its own checkpoint; the sinks' commit logs make
every line appear exactly once across stops and restarts, whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.session import new_output_path
from sensorwatch.sources import exports as X
from sensorwatch.streaming.scoring import table_files, table_stream


def run_export_stream(
    spark: SparkSession, folder: str, file_glob: str, out: str, max_files_per_trigger: int | None = None
) -> None:
    """Load every export file available in ``folder`` into ``out/rows`` and ``out/quarantine``, then stop."""
    source = table_stream(spark, folder, file_glob, max_files_per_trigger)
    sinks = {
        "rows": X.typed_rows(source),
        "quarantine": X.schema_check(source).filter(F.col("status") == "rejected"),
    }
    queries = [
        df.writeStream.format("parquet")
        .option("path", f"{out}/{name}")
        .option("checkpointLocation", f"{out}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        for name, df in sinks.items()
    ]
    for q in queries:
        q.awaitTermination()


def exports_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export table into typed rows (quarantining failing files); return the rows sink."""
    out = new_output_path(spark, "scada_export_stream")
    run_export_stream(spark, *table_files(spark, root, "scada_exports"), out)
    return spark.read.parquet(f"{out}/rows")
