"""Session helpers: the shared working folder and lineage cutting."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.ordgrove.outputDir"
_fallback_dirs: dict[int, str] = {}
METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
#: The JVM interprets longer methods instead of compiling them.
LONGEST_COMPILED = 8000


def shared_dir(spark: SparkSession) -> str:
    """The folder that iterative jobs write checkpoints and side tables to.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    a cluster session without one is refused, since a machine-local folder
    would not survive the loss of that machine.  Only a local-mode session
    that names none (local runs and tests) gets a private temporary folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _fallback_dirs:
        current = sc.getCheckpointDir()
        if current:
            _fallback_dirs[key] = os.path.dirname(current.rstrip("/"))
        else:
            folder = tempfile.mkdtemp(prefix="ordgrove-")
            sc.setCheckpointDir(folder)
            _fallback_dirs[key] = folder
    return _fallback_dirs[key]


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write (models, metrics, quarantine)."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return os.path.join(shared_dir(spark), "tables")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table of this run."""
    return os.path.join(output_dir(spark), name, f"run-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, tag: str = "step") -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    One job computes and writes the rows (``Dataset.checkpoint`` would compute
    them twice); the returned DataFrame starts a new, one-step plan.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "steps", f"{tag}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path), path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its plan.

    Used once per level or round of an iterative job so that plans stay small
    and a lost executor only recomputes the current step.
    """
    return materialize(df)[0]


def remove_steps(spark: SparkSession, paths: list[str]) -> None:
    """Delete step folders this run wrote with ``materialize``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        hp.getFileSystem(conf).delete(hp, True)


def for_wide_tables(job: Callable) -> Callable:
    """Let ``job(spark, ...)`` read tables of many columns at compiled speed.

    The code that Spark generates for dozens of columns at once is so long that the
    JVM only interprets it.  While the job runs, Spark splits such code up.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(METHOD_CONF)
        spark.conf.set(METHOD_CONF, LONGEST_COMPILED)
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(METHOD_CONF, before)

    return run


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
