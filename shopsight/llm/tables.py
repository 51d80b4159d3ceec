"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from shopsight.sources.storage import run_dir

#: With this setting Spark deletes the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where the tables written by this process lie.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the table read back.

    This cuts the lineage, so a lost executor costs no recomputation, and
    later plans know the table's true size: small ones are broadcast, and
    joins of large ones have two plain sides that adaptive execution can split.
    The shuffle files behind the table are deleted as soon as it is written.
    """
    path, conf = run_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once all that was derived from them is written itself."""
    for table in tables:
        context, path = table.sparkSession.sparkContext, _written.pop(table)
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
