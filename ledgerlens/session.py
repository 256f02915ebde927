"""Spark session settings and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; a cluster session is expected to carry them.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "ledgerlens", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session for trials and tests, with the web UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("LEDGERLENS_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the session's checkpoint folder; only a local session without one
    gets a fresh scratch folder of its own."""
    found = checkpoint_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return found
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    The result is written to the checkpoint folder and its lineage cut, so lost
    executors do not force a recomputation from the raw tables. On a cluster the
    session must name a shared folder for that.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``df`` once for several consumers, like :func:`materialize`, as compressed columns.

    Consumers read only the columns they use, and Spark knows the size, so that it can
    send a small table to a large one. With ``keys``, by which :func:`deal` has dealt the
    rows, the copy is bucketed: joins and groups on these keys leave its rows where they are.
    """
    spark = df.sparkSession
    name = f"stored_{uuid.uuid4().hex}"
    path = os.path.join(ensure_checkpoint_dir(spark), name)
    if not keys:
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)
    df.write.format("parquet").option("compression", "zstd").bucketBy(_dealt(spark), *keys).option("path", path).saveAsTable(name)
    found = spark.table(name)
    # Only the catalog needs no name for it; the files of a table with its own path stay.
    spark.sql(f"DROP TABLE {name}")
    return found


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` over as many partitions as :func:`store` makes buckets."""
    return df.repartition(_dealt(df.sparkSession), *keys)


def _dealt(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"


def _outputs(spark: SparkSession, name: str) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(ensure_checkpoint_dir(spark), "reports")
    return os.path.join(root, name)


def output_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``.

    Runs lie next to each other under the session setting
    ``spark.ledgerlens.output.dir``, or under the checkpoint folder without it.
    Nothing that an earlier run wrote is touched; :func:`latest_output` finds the
    run that holds now.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return os.path.join(_outputs(spark, name), f"run-{started}-{uuid.uuid4().hex[:8]}")


def latest_output(spark: SparkSession, name: str, table: str = "") -> str:
    """Folder of ``table`` in the newest run of the job ``name`` that finished writing it."""
    context = spark.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(os.path.join(_outputs(spark, name), "run-*", table, "_SUCCESS"))
    found = done.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"no finished run of {name}")
    return max(status.getPath().getParent().toString() for status in found)
