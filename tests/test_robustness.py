"""Results that must not depend on settings, file layout or where a run stopped."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.operators.kmeans import kmeans_fit
from shopsight.operators.sampling import sample_with_replacement
from shopsight.plans.invoices import drop_columns
from shopsight.sources import extracts
from shopsight.sources.invoices import clean_invoice_lines, read_invoice_lines
from shopsight.streaming import incremental, jobs


@pytest.fixture(scope="module")
def data(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


def test_sample_does_not_depend_on_shuffle_partitions(spark):
    rows = spark.range(120_000).withColumnRenamed("id", "key")
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in ("4", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found.append(sorted(r.key for r in sample_with_replacement(rows, "key", 0.01).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 1200


def test_kmeans_beyond_its_first_sample_reaches_the_fixed_point(spark):
    x = np.random.default_rng(5).normal(size=(3000, 2))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ["a", "b"])
    from shopsight.operators.kmeans import kmeans_sweep

    fit = kmeans_sweep(df, ["a", "b"], [5], warm_sample=100, candidates=100)[5]
    centres = np.array(fit.centres)
    label = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    assert fit.converged and fit.sizes == np.bincount(label).tolist()
    assert np.allclose([x[label == j].mean(0) for j in range(5)], centres, atol=1e-9)
    with pytest.raises(RuntimeError, match="converged"):
        kmeans_sweep(df, ["a", "b"], [5], warm_sample=100, candidates=100, max_iter=1)
    assert kmeans_fit(df, ["a", "b"], 1).sizes == [3000]


def test_stream_reads_a_table_of_several_files(spark, data, scratch):
    raw = read_invoice_lines(spark, f"{data}/invoice_lines.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/in/invoice_lines.parquet")
    lines = jobs.stream_invoice_lines_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert lines.count() == raw.select("index_no").distinct().count()


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4, 5, 6, 7])
def test_customer_totals_survive_a_stop_after_any_write(spark, data, scratch, monkeypatch, stop_after):
    raw = read_invoice_lines(spark, f"{data}/invoice_lines.parquet")
    raw = raw.where("loaded_at < '2010-12-16'")
    writes = []

    def counted(write):
        def run(*args, **kwargs):
            if len(writes) == stop_after:
                raise KeyboardInterrupt
            writes.append(1)
            return write(*args, **kwargs)

        return run

    with monkeypatch.context() as m:
        for name in ("overwrite_partitions", "write_table"):
            m.setattr(incremental, name, counted(getattr(incremental, name)))
        with pytest.raises(KeyboardInterrupt):
            incremental.merge_customer_totals(raw, scratch, days_per_commit=3)
    totals = incremental.merge_customer_totals(raw, scratch, days_per_commit=3)
    lines = clean_invoice_lines(raw).where("customer_id is not null")
    want = lines.groupBy("customer_id").agg(F.count("*").alias("frequency"))
    assert sorted(totals.select("customer_id", "frequency").collect()) == sorted(want.collect())


def test_large_load_day_is_written_by_several_tasks(spark, scratch, monkeypatch):
    from shopsight.sources import storage

    monkeypatch.setattr(storage, "ROWS_PER_FILE", 1000)
    rows = spark.range(5000).select(F.col("id").alias("key"), F.lit("one day").alias("day"))
    # These partitions are tiny, so adaptive execution would join them again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    storage.overwrite_partitions(storage.distinct_by_partition(rows, "day", "key"), scratch, ["day"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(scratch).count() == 5000
    assert len([f for f in os.listdir(f"{scratch}/day=one day") if f.endswith(".parquet")]) > 2


def test_unknown_column_is_an_error(spark):
    df = spark.range(2).withColumn("Name", F.lit("x"))
    assert drop_columns(df, ["id"]).columns == ["Name"]
    with pytest.raises(ValueError, match="name"):
        drop_columns(df, ["name"])


def test_csv_extracts_keep_values_and_refuse_bad_ones(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("monetary_value,customer_id,frequency,recency\n0.1,5,2,0\n-3.25,6,,1\n")
    rows = extracts.read_csv(spark, f"{scratch}/a.csv", extracts.RFM_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(5, 0, 2, 0.1), (6, 1, None, -3.25)]
    with pytest.raises(ValueError, match="tenure"):
        extracts.read_csv(spark, f"{scratch}/a.csv", extracts.RFMT_SCHEMA)
    with open(f"{scratch}/b.csv", "w") as f:
        f.write("customer_id,recency,frequency,monetary_value\n5,soon,1,2.0\n")
    with pytest.raises(Exception, match="recency is no bigint"):
        extracts.read_csv(spark, f"{scratch}/b.csv", extracts.RFM_SCHEMA).collect()


def test_csv_files_with_different_column_orders(spark, scratch):
    folder = os.path.join(scratch, "rfm extract")
    os.makedirs(folder)
    for name, text in {
        "a.csv": "customer_id,recency,frequency,monetary_value\n1,2,3,4.5\n",
        "b.csv": '"monetary_value",customer_id,extra,frequency,recency\n-0.5,6,x,,8\n',
        "c.csv": "customer_id,recency,frequency,monetary_value\n",
    }.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = extracts.read_csv(spark, folder, extracts.RFM_SCHEMA).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 3, 4.5), (6, 8, None, -0.5)]
