"""Session settings and the shared work folder for job outputs.

Jobs that write intermediate or final outputs (sinks, streaming checkpoints,
lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so
the library reads it from the session; it only supplies its own when the
setting is missing and Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC timestamps, adaptive execution with skew
# handling, and Arrow batches bounded for the Python services.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "voxflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    In local mode with no setting, a fresh folder is created and registered as
    the session's checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return os.path.dirname(existing.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="voxflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` in the shared folder.

    Folders are never removed by the library; keep or expire them with the
    shared folder's own retention policy.
    """
    return f"{shared_dir(spark)}/voxflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of ``job`` and read it back.

    Later steps start from these files: nothing is computed twice, not even values that another run
    would give differently, and a lost executor costs only the running stage.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Python stages that call library code (batch services, models) need the
    package on the executors; when it is not installed there, a zip of it is
    added with ``addPyFile``, which Spark distributes to every executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) ship code with addArtifacts instead.
        return
    if id(sc) in _SHIPPED:
        return
    import zipfile

    import voxflow
    root = os.path.dirname(os.path.abspath(voxflow.__file__))
    folder = tempfile.mkdtemp(prefix="voxflow-pyfiles-")
    archive = os.path.join(folder, "voxflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for dirpath, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
