"""Session settings and shared working folders.

Jobs that must cut lineage or write intermediate tables do so under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). The folder is
read from the session; it is only chosen here when the session has none and
runs in local mode, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Settings a job wants on any cluster: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tabulon", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the context if needed.

    The order is: the context's folder, then ``spark.checkpoint.dir``. Only a
    local-mode session with neither gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder"
            )
        conf_dir = tempfile.mkdtemp(prefix="tabulon-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


# Working folders that this process has named and not removed yet.
_made: dict[str, None] = {}


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    _made[path] = None
    return path


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a working folder of this process, which ``fresh_dir`` must have named."""
    if path not in _made:
        raise ValueError(f"not a working folder of this process: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    del _made[path]


@contextmanager
def working_dirs(spark: SparkSession) -> Iterator[None]:
    """Remove the working folders that are named inside the block once it ends.

    Results of the block must be written by then, to a folder named before it.
    """
    before = set(_made)
    try:
        yield
    finally:
        for path in [p for p in _made if p not in before]:
            remove_dir(spark, path)


def materialize(df, purpose: str):
    """Write a DataFrame as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but stores compressed
    columns, so later reads of a few columns scan only those, and a lost
    executor's work is re-read rather than recomputed.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows with a number of their own in column ``name``, the same whenever they are read.

    Rows of files are numbered by file and place in it, so nothing is copied. Others are stored first.
    """
    spark = rows.sparkSession
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        paths = rows.select(file.alias("path"), place.alias("place")).select("path").distinct()
    except AnalysisException:
        return materialize(rows.withColumn(name, F.monotonically_increasing_id()), "numbered")
    # One row per file.
    files = materialize(paths.select("path", F.row_number().over(Window.orderBy("path")).alias("file")), "files")
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    placed = rows.select(own.alias("row"), file.alias("path"), place.alias("place"))
    number = F.shiftleft(F.col("file").cast("bigint"), 40) + F.col("place")
    return placed.join(F.broadcast(files), "path").select(
        *[F.col("row")[c].alias(c) for c in rows.columns], number.alias(name))


def fresh_name(prefix: str) -> str:
    """A database or table name nobody else uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
