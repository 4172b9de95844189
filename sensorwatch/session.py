"""Session helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "sensorwatch.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that is used when
    set. Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorwatch-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this cluster")
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``sensorwatch.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else checkpoint_dir(spark).rstrip("/") + "/tables"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for one table written by one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def model_path(spark: SparkSession, name: str) -> str:
    """Folder of the fitted model that a caller saved as ``name``."""
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"not a model name: {name!r}")
    return f"{output_root(spark)}/models/{name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless an earlier run has written there; return the table read back."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application).

    Executors that have the package installed need nothing; otherwise the package is
    zipped into a fresh folder of its own and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="sensorwatch-pkg-"), "sensorwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
