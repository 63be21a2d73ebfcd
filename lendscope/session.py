"""Session helpers: the settings the jobs assume, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)

# Settings every job relies on: ANSI-safe arithmetic is written with try_* functions,
# timestamps are read and written in UTC, and adaptive execution re-plans joins
# (skewed customers, small dimensions) from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lendscope", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write intermediate tables there.

    A local-mode session (driver and executors in one process) with no folder
    set gets a fresh temporary one; on a cluster an unset folder is an error,
    since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="lendscope-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/lendscope/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df, spark: SparkSession | None = None, purpose: str = "stage"):
    """Cut lineage by writing ``df`` to the shared folder and reading it back.

    Used where a result feeds several later jobs (fitted scores, cleaned panel):
    recomputation after a lost executor then starts from the written files,
    not from the raw tables. The files stay, since the result is read lazily,
    unless ``temporary_tables`` surrounds the call.
    """
    spark = spark or df.sparkSession
    path = new_work_dir(spark, purpose)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialise`` writes within the block once it ends, also after an error.

    For jobs whose results are written elsewhere by then; whatever still reads
    one of the tables must run inside the block.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
