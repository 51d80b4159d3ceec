"""Load-day merges of the export feed into the clean line table and customer totals.

The feed arrives in load days (the calendar day of ``loaded_at``).  Repeats
of a line are identical in every column, ``loaded_at`` included, so every
copy of a line lands in the same load day.  That makes a load day a
partition of the clean line table: merging a day is an overwrite of that
one partition with the distinct lines that it held or now brings, which
inserts unseen lines and changes nothing when a day is merged again.

A progress log records each merged day, and what the feed held of it, after
its partition is written.  A run merges the days that the log lacks or knows
with other lines, in day order, so a day may arrive in several files.  A run
that stops between the two writes merges that day again on restart.

``merge_customer_totals`` keeps per-customer purchase totals the same way:
each merged day adds a partition of per-customer deltas computed from that
day's merged lines, and the customer table is the fold of the deltas, so no
run recomputes from the whole line history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.numeric import line_total
from shopsight.sources.invoices import CLEAN_LINE_COLUMNS, to_clean_lines
from shopsight.sources.storage import (
    checkpoint_lineage,
    committed,
    distinct_by_partition,
    overwrite_partitions,
    path_exists,
    write_table,
)

DAY = "load_day"
#: Load days merged and logged together; a stopped run repeats at most these.
DAYS_PER_COMMIT = 100


def load_days(raw: DataFrame) -> list[dt.date]:
    """Distinct load days of the feed, in order (one value per calendar day)."""
    return sorted(r[0] for r in raw.select(F.to_date("loaded_at").alias(DAY)).distinct().collect())


def day_contents(raw: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Rows and a checksum of the line ids of each load day, to tell whether a day brings other lines than before."""
    day = F.to_date("loaded_at").alias(DAY)
    held = raw.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("index_no")).alias("checksum"))
    return {r[DAY]: (r["rows"], r["checksum"]) for r in held.collect()}


def progress_log(spark: SparkSession, progress_path: str) -> dict[dt.date, Row]:
    """The record of each merged day: ``rows`` and ``checksum`` of what was merged last, and ``merged_at``.

    Each day's log partition appears only when its write commits, so an
    existing partition is a finished record.
    """
    if not path_exists(spark, progress_path):
        return {}
    return {r[DAY]: r for r in spark.read.parquet(progress_path).collect()}


def merged_days(spark: SparkSession, progress_path: str) -> set[dt.date]:
    """Load days recorded as merged in the progress log."""
    return set(progress_log(spark, progress_path))


def _chunks(days: list[dt.date], size: int | None) -> Iterable[list[dt.date]]:
    if not days:
        return
    step = len(days) if not size else max(1, size)
    for i in range(0, len(days), step):
        yield days[i : i + step]


def merge_days(
    raw: DataFrame,
    progress_path: str,
    merge: Callable[[DataFrame, list[dt.date], set[dt.date]], None],
    days: list[dt.date] | None = None,
    days_per_commit: int | None = DAYS_PER_COMMIT,
) -> list[dt.date]:
    """Hand each load day with lines that the log doesn't know to ``merge``, then log it; returns these days.

    ``merge`` takes the rows of some days, the days, and which of them were
    merged before.  It may see a day again after a stop, so repeating it must
    change nothing.  ``days`` limits the run to those days.
    """
    spark, held, log = raw.sparkSession, day_contents(raw), progress_log(raw.sparkSession, progress_path)
    wanted = sorted(held if days is None else held.keys() & set(days))
    pending = [d for d in wanted if d not in log or held[d] != (log[d]["rows"], log[d]["checksum"])]
    for chunk in _chunks(pending, days_per_commit):
        # The range reaches the scan; the days then pick from it.
        within = (F.col("loaded_at") >= F.lit(chunk[0])) & (F.col("loaded_at") < F.lit(chunk[-1] + dt.timedelta(days=1)))
        merge(raw.where(within & F.to_date("loaded_at").isin(chunk)), chunk, log.keys() & set(chunk))
        now = dt.datetime.now()
        _record(spark, [(d, *held[d], now) for d in chunk], progress_path)
    return pending


def merge_load_days(
    raw: DataFrame,
    table_path: str,
    progress_path: str,
    days: list[dt.date] | None = None,
    days_per_commit: int | None = DAYS_PER_COMMIT,
    files_per_day: int | None = None,
    then: Callable[[list[dt.date]], None] | None = None,
) -> list[dt.date]:
    """Merge load days of ``raw`` into the clean line table; returns the days that were merged.

    ``days`` limits the run to those days.  Days whose lines are merged
    already are skipped, so a rerun is a no-op.  A day that brings further
    lines is merged again: it keeps the lines it has, whether or not ``raw``
    still holds them.  Each commit overwrites the partitions of its days,
    calls ``then`` with them for what depends on the new lines, and records
    the days last.  A run that stops in between repeats at most one commit.
    ``files_per_day`` follows from the largest day unless given, so one large
    day is written by several tasks.
    """

    def merge(new: DataFrame, chunk: list[dt.date], again: set[dt.date]) -> None:
        batch = to_clean_lines(new).withColumn(DAY, F.to_date("loaded_at"))
        if again:
            # These partitions are about to be replaced, so what they hold is set aside first.
            before = raw.sparkSession.read.parquet(table_path).where(F.col(DAY).isin(sorted(again)))
            batch = batch.unionByName(checkpoint_lineage(before))
        overwrite_partitions(distinct_by_partition(batch, DAY, "line_id", files_per_day), table_path, [DAY])
        if then:
            then(chunk)

    return merge_days(raw, progress_path, merge, days, days_per_commit)


def _record(spark: SparkSession, entries: list[tuple], progress_path: str) -> None:
    """Write days into a progress log; writing a day again replaces its record."""
    log = spark.createDataFrame(entries, f"{DAY} date, rows long, checksum long, merged_at timestamp")
    overwrite_partitions(log.coalesce(1).withColumn("merged_day", F.col(DAY)), progress_path, ["merged_day"])


def read_line_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean line table kept by ``merge_load_days`` (partition column dropped)."""
    return spark.read.parquet(table_path).select(*CLEAN_LINE_COLUMNS)


def merge_customer_totals(
    raw: DataFrame,
    out_dir: str,
    days: list[dt.date] | None = None,
    days_per_commit: int | None = DAYS_PER_COMMIT,
) -> DataFrame:
    """Merge load days into per-customer totals; returns the customer table.

    Layout under ``out_dir``: ``lines`` (the merged line table, which tracks
    the merged line ids), ``lines_progress``, ``deltas`` (per load day and
    customer), ``customers`` (the fold of all deltas) and
    ``customers_progress`` (the days folded into it).  A day is logged only
    after its deltas are written, and the fold is repeated until its log
    holds every merged day, so a stop at any point is made up for by the next run.
    """
    spark = raw.sparkSession
    lines_path, progress = f"{out_dir}/lines", f"{out_dir}/lines_progress"
    deltas_path, customers_path = f"{out_dir}/deltas", f"{out_dir}/customers"

    def write_deltas(chunk: list[dt.date]) -> None:
        day_lines = spark.read.parquet(lines_path).where(F.col(DAY).isin(chunk) & F.col("customer_id").isNotNull())
        delta = day_lines.groupBy(DAY, "customer_id").agg(
            F.min("invoice_ts").alias("first_purchase_ts"),
            F.max("invoice_ts").alias("last_purchase_ts"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(line_total()).alias("monetary_value"),
        )
        overwrite_partitions(delta.repartition(DAY), deltas_path, [DAY])

    merge_load_days(raw, lines_path, progress, days, days_per_commit, then=write_deltas)
    folded_log = f"{out_dir}/customers_progress"
    merged, folded_days = progress_log(spark, progress), progress_log(spark, folded_log)
    # A day merged again since the last fold has a later record.
    unfolded = [r for d, r in merged.items() if d not in folded_days or folded_days[d]["merged_at"] != r["merged_at"]]
    if (unfolded or not committed(spark, customers_path)) and path_exists(spark, deltas_path):
        folded = spark.read.parquet(deltas_path).groupBy("customer_id").agg(
            F.min("first_purchase_ts").alias("first_purchase_ts"),
            F.max("last_purchase_ts").alias("last_purchase_ts"),
            F.sum("frequency").cast("bigint").alias("frequency"),
            F.sum("monetary_value").cast("decimal(33,2)").alias("monetary_value"),
        )
        write_table(folded, customers_path)
        if unfolded:
            _record(spark, [(r[DAY], r["rows"], r["checksum"], r["merged_at"]) for r in unfolded], folded_log)
    return spark.read.parquet(customers_path)
