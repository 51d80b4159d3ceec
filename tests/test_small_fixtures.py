"""Hand-checked results on small tables built here, odd rows included.

The invoice fixture covers two lines on one invoice, a year boundary, a
purchase on the snapshot's eve (recency 0), month ends and starts, a cohort
that skips a month, a return that nets spend to 0, a single purchase and a
guest line.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopsight.functions.dates import elapsed_days, month_label, timestamp_ntz
from shopsight.functions.numeric import round_half_even
from shopsight.operators import common
from shopsight.operators.binning import quantile_bins
from shopsight.operators.kmeans import assign_clusters, kmeans_fit, kmeans_sweep
from shopsight.operators.profile import profile_overview
from shopsight.operators.quantiles import exact_quantiles, value_ranks
from shopsight.operators.sampling import sample_with_replacement
from shopsight.operators.scaling import log_standardize, standardize
from shopsight.plans import cohorts, invoices, rfm
from shopsight.sources import invoices as invoice_source
from shopsight.sources.invoices import RAW_LINE_SCHEMA, without_repeats

SNAPSHOT = "2011-12-10 00:00:00"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# (index_no, invoice_no, customer_id, invoice_date, quantity, unit_price, country)
LINES = [
    (1, "100", 1, "2010-12-01 08:00", 2, "5.00", "UK"),
    (2, "100", 1, "2010-12-01 08:00", 1, "10.00", "UK"),
    (3, "101", 1, "2011-01-15 10:00", 3, "10.00", "UK"),
    (4, "102", 1, "2011-12-09 12:00", 5, "10.00", "UK"),
    (5, "103", 2, "2010-12-31 23:59", 1, "20.00", "FR"),
    (6, "104", 3, "2011-01-01 00:00", 2, "2.50", "DE"),
    (7, "105", 3, "2011-03-10 00:00", 4, "2.50", "DE"),
    (8, "106", 4, "2011-01-20 09:00", 1, "30.00", "UK"),
    (9, "107", 4, "2011-03-05 09:00", 1, "30.00", "UK"),
    (10, "108", 4, "2011-11-10 00:00", 1, "30.00", "UK"),
    (11, "109", 5, "2011-11-01 00:00", 1, "8.00", "FR"),
    (12, "110", 5, "2011-11-30 00:00", -1, "8.00", "FR"),
    (13, "111", 6, "2011-11-20 00:00", 10, "4.00", "UK"),
    (14, "112", None, "2011-06-01 00:00", 1, "1.00", "UK"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for i, inv, cust, ts, q, p, country in LINES:
        rows.append((i, inv, "85123A", "ITEM", q, _ts(ts), Decimal(p), cust, country, _ts(ts)))
    # A re-sent copy of line 3: identical in every column, it must count once.
    rows.append(rows[2])
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def test_rfm_metrics_and_tiers(lines):
    m = rfm.rfm_metrics(lines, SNAPSHOT, tenure=True).toPandas().set_index("customer_id").sort_index()
    assert list(m["recency"]) == [0, 343, 275, 30, 10, 20]
    assert list(m["frequency"]) == [4, 1, 2, 3, 2, 1]
    assert list(m["monetary_value"]) == [100.0, 20.0, 15.0, 90.0, 0.0, 40.0]
    assert list(m["tenure"]) == [373, 343, 343, 323, 39, 20]

    scored = rfm.rfm_scores(rfm.rfm_metrics(lines, SNAPSHOT)).toPandas().set_index("customer_id").sort_index()
    assert list(scored["r"]) == [3, 1, 1, 2, 3, 2]
    assert list(scored["f"]) == [3, 1, 2, 3, 2, 1]
    assert list(scored["m"]) == [3, 2, 1, 3, 1, 2]
    assert list(scored["rfm_level"]) == ["Middle", "Low", "Low", "Middle", "Middle", "Low"]

    tiers = rfm.rfm_tiers(rfm.rfm_scores(rfm.rfm_metrics(lines, SNAPSHOT))).toPandas().set_index("rfm_level")
    assert tiers.loc["Low"].tolist() == [212.7, 1.3, 25.0, 3]
    assert tiers.loc["Middle"].tolist() == [13.3, 3.0, 63.3, 3]
    assert "Top" not in tiers.index


def test_quartile_scores_can_reach_top(lines):
    scored = rfm.rfm_scores(rfm.rfm_metrics(lines, SNAPSHOT), q=4).toPandas()
    assert scored["rfm_score"].between(3, 12).all()


def test_cohorts_both_ages(lines):
    ordinal = cohorts.monthly_cohort_retention(lines).toPandas()
    got = {(r.cohort_group, r.invoice_period): (r.cohort_period, r.total_users, r.retention)
           for r in ordinal.itertuples()}
    assert got[("2010-12", "2011-12")] == (3, 1, 0.5)
    assert got[("2011-01", "2011-03")] == (2, 2, 1.0)
    assert got[("2011-01", "2011-11")] == (3, 1, 0.5)
    assert got[("2011-11", "2011-11")] == (1, 2, 1.0)

    calendar = cohorts.calendar_cohort_retention(lines).toPandas()
    cal = {(str(r.cohort_month), r.cohort_index): (r.customers, r.retention_pct) for r in calendar.itertuples()}
    assert cal[("2010-12-01", 13)] == (1, 50.0)
    assert cal[("2011-01-01", 3)] == (2, 100.0)
    assert cal[("2011-01-01", 11)] == (1, 50.0)
    assert len(cal) == 7

    rollup = cohorts.cohort_rollup(lines).toPandas()
    first = rollup[(rollup.cohort_group == "2010-12") & (rollup.invoice_period == "2010-12")].iloc[0]
    assert (first.total_users, first.total_orders, float(first.total_charges)) == (2, 2, 35.0)

    sizes = cohorts.cohort_sizes(lines).toPandas()
    assert sizes["customers"].sum() == 6


def test_lines_with_cohort_keeps_guests(lines):
    tagged = cohorts.lines_with_cohort(lines).toPandas()
    assert len(tagged) == 14
    guest = tagged[tagged.customer_id.isna()].iloc[0]
    assert pd.isna(guest.cohort_month) and pd.isna(guest.cohort_index)


def test_wide_tables_have_nulls_not_zeros(lines):
    wide = cohorts.cohort_counts_pivot(lines).toPandas().set_index("cohort_month")
    assert list(wide.columns) == [str(i) for i in range(1, 14)]
    row = wide.loc[dt.date(2011, 1, 1)]
    assert row["1"] == 2 and pd.isna(row["2"]) and row["3"] == 2
    heat = cohorts.retention_heatmap(lines).toPandas()
    assert sorted(heat["month_label"]) == ["Dec '10", "Jan '11", "Nov '11"]


def test_distinct_counts_count_missing_as_a_value(lines):
    row = invoices.distinct_counts(lines).first()
    assert (row["customers"], row["invoices"]) == (7, 13)


def test_bins_right_closed_and_ties_share(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 2, 2, 3, 4, 5, 6, 7])], "id int, v double")
    got = quantile_bins(df, ["v"], 3).orderBy("id").select("v_bin").toPandas()["v_bin"].tolist()
    assert got == [1, 1, 1, 1, 2, 2, 3, 3, 3]


def test_repeated_edges_fail(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 1, 2])], "id int, v double")
    with pytest.raises(Exception, match="repeat"):
        quantile_bins(df, ["v"], 3).collect()


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    q = {r["p"]: r["quantile"] for r in exact_quantiles(df, ["v"], [0.25, 0.5]).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5}


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 500), np.full(300, 7), rng.normal(0, 100, 200)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.1, 1 / 3, 0.5, 2 / 3, 0.99, 1.0]
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, ["v"], probs, buckets=buckets).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)


def test_value_ranks_are_average_ranks(spark):
    values = [5.0, 1.0, 5.0, 3.0, 5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = {r["v"]: r["rank0"] + (r["copies"] + 1) / 2 for r in value_ranks(df, "v", buckets=2).collect()}
    expected = pd.Series([v for v in values if v is not None]).rank(method="average")
    for v, rnk in zip([v for v in values if v is not None], expected):
        assert ranks[v] == rnk


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    _, stats = standardize(df, ["x"])
    assert stats.deviations[0] == pytest.approx(1.118034, rel=1e-6)
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    out, _ = standardize(const, ["x"], ["z"])
    assert [r["z"] for r in out.collect()] == [0.0, 0.0, 0.0]


def test_log_standardize_drops_or_raises(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, 10.0), (4, None)], "customer_id long, x double")
    kept, _ = log_standardize(df, ["x"], ["z"])
    assert sorted(r["customer_id"] for r in kept.collect()) == [1, 3]
    with pytest.raises(Exception, match="log"):
        log_standardize(df, ["x"], ["z"], on_invalid="raise")[0].collect()


def test_rounding_half_even_on_scaled_values(spark):
    df = spark.createDataFrame([(v,) for v in [0.125, 2.675, 1.015, 0.545]], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [0.12, 2.68, 1.01, 0.55]


def test_elapsed_days_floor_and_label(spark):
    df = spark.createDataFrame([(_ts("2011-12-10 12:00"), dt.date(2010, 12, 1))], "ts timestamp_ntz, m date")
    row = df.select(elapsed_days("ts", timestamp_ntz(SNAPSHOT)).alias("d"), month_label("m").alias("l")).first()
    assert (row["d"], row["l"]) == (-1, "Dec '10")


def test_kmeans_recovers_planted_clusters(spark):
    pts = [(0.0, 0.0), (0.0, 2.0), (30.0, 0.0), (30.0, 2.0), (60.0, 0.0), (60.0, 2.0)]
    df = spark.createDataFrame(pts, "a double, b double")
    fit = kmeans_fit(df, ["a", "b"], 3)
    assert fit.converged
    assert fit.centres == [(0.0, 1.0), (30.0, 1.0), (60.0, 1.0)]
    assert fit.cost == pytest.approx(6.0)
    one = kmeans_sweep(df, ["a", "b"], [1])[1]
    assert one.cost == pytest.approx(3606.0)


def test_kmeans_sweep_gives_fixed_points(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(c, 1.0, (40, 2)) for c in (0, 5, 10)])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double").repartition(3)
    fits = kmeans_sweep(df, ["a", "b"], range(1, 7), seed=1)
    for k, fit in fits.items():
        c = np.array(fit.centres)
        assert len(c) == k and fit.converged
        labels = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        assert np.bincount(labels, minlength=k).tolist() == fit.sizes
        for j in range(k):
            assert np.allclose(x[labels == j].mean(0), c[j], atol=1e-12)
    again = kmeans_sweep(df.repartition(5), ["a", "b"], [3], seed=1)[3]
    assert again.centres == fits[3].centres
    labelled = assign_clusters(df, ["a", "b"], fits[3].centres).toPandas()
    assert labelled["cluster"].value_counts().sort_index().tolist() == fits[3].sizes


def test_sample_with_replacement_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(i, f"line {i}") for i in range(1003)], "id long, text string")
    a = sample_with_replacement(df, "id", 0.2, seed=1)
    b = sample_with_replacement(df.repartition(7), "id", 0.2, seed=1)
    rows_a = sorted(r["id"] for r in a.collect())
    rows_b = sorted(r["id"] for r in b.collect())
    assert len(rows_a) == round(0.2 * 1003)
    assert rows_a == rows_b
    assert len(set(rows_a)) < len(rows_a)


def test_line_rules(spark):
    rows = [
        # Made up for the test: one line per rule, and a clean one.
        (1, "C200", "85123A", "MUG", 2, _ts("2011-01-01 10:00"), Decimal("1.00"), 1, "UK", _ts("2011-01-01 10:00")),
        (2, "201", "DISC", "Discount", -1, _ts("2011-01-01 10:00"), Decimal("5.00"), 1, "UK", _ts("2011-01-01 10:00")),
        (3, "202x", "ADJ", "  ", 1, _ts("2011-01-01 10:00"), Decimal("-3.00"), None, "UK", _ts("2011-01-01 10:00")),
        (4, "203", "22423", "CAKE STAND", 1, _ts("2011-01-01 10:00"), Decimal("0.00"), 2, "UK", _ts("2011-01-01 10:00")),
        (5, "204", "22423", "CAKE STAND", 1, _ts("2011-01-01 10:00"), Decimal("3.00"), 2, "UK", _ts("2011-01-01 10:00")),
    ]
    from shopsight.sources.invoices import clean_invoice_lines

    clean = clean_invoice_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    got = {r["line_id"]: r["reasons"] for r in invoices.invoice_line_rejects(clean).collect()}
    assert got == {
        1: ["sign_mismatch"],
        3: ["bad_invoice_no", "negative_price", "null_customer", "null_description"],
        4: ["zero_price"],
    }


def test_head_rows_skip_repeats(spark, lines):
    head = invoices.head_rows(lines).orderBy("position").toPandas()
    assert head["line_id"].tolist() == [1, 2, 5, 6, 3]
    assert head["position"].tolist() == [1, 2, 3, 4, 5]


def test_monthly_scores_and_migration(lines, spark):
    counts = rfm.metrics_at_snapshots(lines, ["2011-06-01 00:00:00", SNAPSHOT]).toPandas()
    before = counts[counts.snapshot == pd.Timestamp("2011-06-01")]
    assert sorted(before.customer_id) == [1, 2, 3, 4]
    # Mid-year frequencies are [3, 1, 2, 2]: both tertile edges are 2, so the
    # mid-year scoring, and with it the migration, must fail.
    with pytest.raises(Exception, match="bin edges repeat"):
        rfm.tier_migration(lines).collect()

    # Two more spring lines for customer 4 make every mid-year edge distinct
    # (frequency [3, 1, 2, 4], recency [136, 151, 83, 59], spend [50, 20, 15, 120]).
    extra = [
        (15, "113", "85123A", "ITEM", 1, _ts("2011-04-01 09:00"), Decimal("15.00"), 4, "UK", _ts("2011-04-01 09:00")),
        (16, "114", "85123A", "ITEM", 1, _ts("2011-04-02 09:00"), Decimal("15.00"), 4, "UK", _ts("2011-04-02 09:00")),
    ]
    wider = lines.unionByName(spark.createDataFrame(extra, RAW_LINE_SCHEMA))
    moved = rfm.tier_migration(wider).toPandas().set_index(["tier_before", "tier_after"])["customers"]
    assert moved.sum() == 6
    assert moved.loc["New"].sum() == 2
    # Mid-year edges: recency 83 / 136, frequency 2 / 3, spend 20 / 50, so
    # (r, f, m) is 1 -> (2, 2, 2) = 6 Middle, 2 -> (1, 1, 1) = 3 Low,
    # 3 -> (3, 1, 1) = 5 Low, 4 -> (3, 3, 3) = 9 Middle; nobody reaches Top.
    assert moved.loc[("Low", slice(None))].sum() == 2
    assert moved.loc[("Middle", slice(None))].sum() == 2


def test_customer_countries_and_repeats(spark):
    rows = [
        (1, "1", "A", "x", 1, _ts("2011-01-01 10:00"), Decimal("1.00"), 7, "Germany", _ts("2011-01-01 10:00")),
        (2, "1", "A", "x", 1, _ts("2011-01-01 10:00"), Decimal("1.00"), 7, "Germany ", _ts("2011-01-01 10:00")),
        (2, "1", "A", "x", 1, _ts("2011-01-01 10:00"), Decimal("1.00"), 7, "Germany ", _ts("2011-01-01 10:00")),
        (3, "2", "A", "x", 1, _ts("2011-01-01 10:00"), Decimal("1.00"), 8, "France", _ts("2011-01-01 10:00")),
    ]
    df = spark.createDataFrame(rows, RAW_LINE_SCHEMA)
    multi = invoices.customer_countries(df).collect()
    assert [(r["customer_id"], r["countries"], r["country_list"], r["lines"]) for r in multi] == [
        (7, 2, ["Germany", "Germany "], 2)
    ]
    rep = invoices.repeated_lines(df).collect()
    assert [(r["line_id"], r["copies"]) for r in rep] == [(2, 2)]
    assert invoices.table_shape(df).first()["row_count"] == 4
    assert df.select(F.lit(1)).count() == 4


def test_cohort_revenue_retention_by_hand(lines, spark):
    got = {
        (str(r["cohort_month"]), r["cohort_index"]): (r["customers"], r["revenue"], r["revenue_retention_pct"])
        for r in cohorts.cohort_revenue_retention(lines).collect()
    }
    assert got == {
        ("2010-12-01", 1): (2, 40.0, 100.0),
        ("2010-12-01", 2): (1, 30.0, 75.0),
        ("2010-12-01", 13): (1, 50.0, 125.0),
        ("2011-01-01", 1): (2, 35.0, 100.0),
        ("2011-01-01", 3): (2, 40.0, 114.29),
        ("2011-01-01", 11): (1, 30.0, 85.71),
        ("2011-11-01", 1): (2, 40.0, 100.0),
    }
    # A cohort whose first month nets to 0 (a sale and its full return) has no base.
    netted = [
        (1, "200", "85123A", "ITEM", 2, _ts("2011-02-03 10:00"), Decimal("4.00"), 9, "UK", _ts("2011-02-03 10:00")),
        (2, "C201", "85123A", "ITEM", -2, _ts("2011-02-04 10:00"), Decimal("4.00"), 9, "UK", _ts("2011-02-04 10:00")),
        (3, "202", "85123A", "ITEM", 1, _ts("2011-03-01 10:00"), Decimal("4.00"), 9, "UK", _ts("2011-03-01 10:00")),
    ]
    rows = cohorts.cohort_revenue_retention(spark.createDataFrame(netted, RAW_LINE_SCHEMA)).orderBy("cohort_index").collect()
    assert [(r["cohort_index"], r["revenue"], r["revenue_retention_pct"]) for r in rows] == [(1, 0.0, None), (2, 4.0, None)]


def test_cohort_line_averages_by_hand(lines):
    got = {
        (str(r["cohort_month"]), r["cohort_index"]): (r["lines"], r["avg_quantity"], r["avg_unit_price"])
        for r in cohorts.cohort_line_averages(lines).collect()
    }
    # The re-sent copy of line 3 counts once; customer 5's return pulls November's quantity down.
    assert got == {
        ("2010-12-01", 1): (3, pytest.approx(4 / 3), pytest.approx(35 / 3)),
        ("2010-12-01", 2): (1, 3.0, 10.0),
        ("2010-12-01", 13): (1, 5.0, 10.0),
        ("2011-01-01", 1): (2, 1.5, 16.25),
        ("2011-01-01", 3): (2, 2.5, 16.25),
        ("2011-01-01", 11): (1, 1.0, 30.0),
        ("2011-11-01", 1): (3, pytest.approx(10 / 3), pytest.approx(20 / 3)),
    }


def test_few_repeats_move_only_their_keys(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("if(id < 990, id, id - 10) AS index_no", "repeat('x', 50) AS note")
    rows = rows.union(spark.sql("SELECT CAST(NULL AS BIGINT), 'y' UNION ALL SELECT NULL, 'y'"))
    found = without_repeats(rows)
    assert found.count() == found.distinct().count() == 991
    # Rows that occur once are only looked up among the repeated keys.
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(invoice_source, "BROADCAST_KEYS", 5)
    assert sorted(without_repeats(rows).collect(), key=str) == sorted(found.collect(), key=str)


def test_more_keys_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(common, "KEYS_PER_TASK", 100)
    keys = spark.range(2500).selectExpr("if(id % 5 = 0, NULL, id % 1250) AS id")
    spread = common.spread_keys(keys, "id")
    assert spread.rdd.getNumPartitions() == 20 and spread.count() == 2000
    got = profile_overview(keys, key="id").first()
    assert (got.rows, got.missing_cells, got.duplicate_rows) == (2500, 500, 1500)
