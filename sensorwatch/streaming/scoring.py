"""Scoring requests as a stream.

The stream reads the request table's files as they arrive, applies the same stateless
transformation as the batch job, and appends one response per request to a Parquet
sink. The sink's commit log and the checkpoint make each request appear exactly once
across stops and restarts; receipt times play no part, so late requests change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorwatch.plans.scoring import answer_requests
from sensorwatch.session import new_output_path
from sensorwatch.sources.models import SavedForest, load_production_forest


def table_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of the Parquet files in ``folder`` whose names match ``file_glob``.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream table ``name``, stored as one file or as a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return (path.toString(), "*.parquet") if folder else (root, path.getName())


def run_scoring_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    sink: str,
    checkpoint: str,
    model: SavedForest,
    max_files_per_trigger: int | None = None,
):
    """Process every request file available in ``folder`` into ``sink`` and stop; safe to call again."""
    responses = answer_requests(table_stream(spark, folder, file_glob, max_files_per_trigger), model)
    query = (
        responses.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def score_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the request table as a stream with the production forest; return the sink's contents."""
    model = load_production_forest(spark, root)
    out = new_output_path(spark, "score_requests_stream")
    run_scoring_stream(spark, *table_files(spark, root, "score_requests"), f"{out}/responses", f"{out}/_checkpoint", model)
    return spark.read.parquet(f"{out}/responses")
