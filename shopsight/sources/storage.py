"""Where jobs write: table paths, the shared work folder and file-system checks.

Jobs that materialize tables (clean lines, quarantines, segment tables,
streaming sinks and their checkpoints) write below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors,
so a lost executor never takes written state with it.  File-system checks
go through Hadoop's ``FileSystem`` so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that one task writes into one file of a partitioned table.
ROWS_PER_FILE = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/shopsight/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a table of several files), false for a single file."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as a table; ``overwrite`` replaces it, so reruns never append."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    This is an idempotent upsert of whole partitions: writing the same
    partition twice leaves the same files.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def distinct_by_partition(
    df: DataFrame, part_col: str, key: str, files_per_partition: int | None = None
) -> DataFrame:
    """Drop repeats of ``key`` and lay rows out for a write partitioned by ``part_col``.

    Rows are hash-partitioned by the output partition and a bucket of the
    key, and repeats are dropped within that layout (copies of a key share
    its partition value), so one shuffle both deduplicates and gives every
    output partition exactly ``files_per_partition`` files.  By default that
    follows from the largest partition, so no task writes more than about
    ``ROWS_PER_FILE`` rows.
    """
    if files_per_partition is None:
        largest = df.groupBy(part_col).count().agg(F.max("count")).first()[0] or 0
        files_per_partition = -(-largest // ROWS_PER_FILE) or 1
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(int(files_per_partition)))
    laid = df.withColumn("_file", bucket).repartition(part_col, "_file")
    return laid.dropDuplicates([part_col, "_file", key]).drop("_file")


def checkpoint_lineage(df: DataFrame) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
