"""Segment reports on the given tables, recomputed by hand from the segment labels.

Which fixed point k-means reaches is open, so each report is checked
against the labels the segmentation returns, not against fixed numbers.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from shopsight.plans import cohorts, rfm, segments

RAW = ["recency", "frequency", "monetary_value"]


def _round(x, digits):
    scale = 10.0**digits
    return np.rint(np.asarray(x, dtype=float) * scale) / scale


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


@pytest.fixture(scope="module")
def seg(spark, data):
    return segments.rfm_segments_job(spark, data).toPandas()


def test_cluster_summary_and_centres_agree_with_labels(spark, data, seg):
    summary = segments.rfm_cluster_summary_job(spark, data).toPandas().sort_values("cluster")
    means = seg.groupby("cluster")[RAW].mean().sort_index()
    assert summary.cluster.tolist() == list(means.index)
    assert summary.customers.tolist() == seg.groupby("cluster").size().sort_index().tolist()
    for col, name in zip(RAW, ["recency_mean", "frequency_mean", "monetary_mean"]):
        assert summary[name].tolist() == pytest.approx(_round(means[col], 1).tolist(), abs=1e-9)

    centres = segments.rfm_cluster_centers_job(spark, data).toPandas().sort_values("cluster")
    z = seg.groupby("cluster")[segments.RFM_Z].mean().sort_index().to_numpy()
    assert np.allclose(centres[segments.RFM_C].to_numpy(float), z, atol=1e-9)
    assert centres["size"].tolist() == seg.groupby("cluster").size().sort_index().tolist()


def test_relative_importance(spark, data, seg):
    got = segments.relative_importance_job(spark, data).toPandas().set_index(["cluster", "metric"])["importance"]
    population = seg[RAW].mean()
    for (cluster, metric), value in got.items():
        want = seg.loc[seg.cluster == cluster, metric].mean() / population[metric] - 1
        assert value == pytest.approx(_round(want, 2), abs=1e-9)
    assert len(got) == 3 * seg.cluster.nunique()


def test_melt_and_snake_profile(spark, data, seg):
    melted = segments.melt_metrics_job(spark, data).toPandas()
    assert list(melted.columns) == ["customer_id", "cluster", "metric", "value"]
    assert len(melted) == 3 * len(seg)
    wide = melted.pivot(index="customer_id", columns="metric", values="value")
    by_id = seg.set_index("customer_id")
    for metric, z in zip(RAW, segments.RFM_Z):
        assert np.allclose(wide[metric].sort_index(), by_id[z].sort_index(), atol=1e-12)

    snake = segments.snake_profile_job(spark, data).toPandas().set_index(["cluster", "metric"])
    stats = melted.groupby(["cluster", "metric"])["value"].agg(["mean", "std", "count"])
    assert sorted(snake.index) == sorted(stats.index)
    for key, row in stats.iterrows():
        got = snake.loc[key]
        assert got["n"] == row["count"]
        assert got["mean"] == pytest.approx(row["mean"], abs=1e-12)
        half = 1.96 * row["std"] / np.sqrt(row["count"])
        if row["count"] > 1:
            assert got["lower"] == pytest.approx(row["mean"] - half, abs=1e-12)
            assert got["upper"] == pytest.approx(row["mean"] + half, abs=1e-12)
        else:
            assert pd.isna(got["lower"]) and pd.isna(got["upper"])


def test_rfmt_segments_labels_and_summary(spark, data):
    seg4 = segments.rfmt_segments_job(spark, data).toPandas()
    scaled = segments.log_standardize_rfmt_job(spark, data).toPandas()
    both = seg4.merge(scaled[["customer_id", *segments.RFMT_Z]], on="customer_id")
    assert len(both) == len(seg4) == len(scaled)
    x = both[segments.RFMT_Z].to_numpy(float)
    centres = both.groupby("cluster")[segments.RFMT_Z].mean().sort_index().to_numpy(float)
    assert len(centres) == 4
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    labels = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (labels == both.cluster.to_numpy()).all()

    summary = segments.rfmt_cluster_summary_job(spark, data).toPandas().sort_values("cluster")
    assert summary.customers.tolist() == seg4.groupby("cluster").size().sort_index().tolist()
    assert summary["tenure_mean"].tolist() == pytest.approx(
        _round(seg4.groupby("cluster")["tenure"].mean().sort_index(), 1).tolist(), abs=1e-9
    )


def test_scoring_invoice_customers_uses_the_fitted_model(spark, data):
    got = segments.score_invoice_customers_job(spark, data).toPandas()
    centres = segments.rfm_cluster_centers_job(spark, data).toPandas().sort_values("cluster")
    c = centres[segments.RFM_C].to_numpy(float)
    x = got[segments.RFM_Z].to_numpy(float)
    d2 = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    assert (d2.argmin(axis=1) == got.cluster.to_numpy()).all()
    assert np.allclose(np.sqrt(d2.min(axis=1)), got.distance, atol=1e-9)

    # Scaling statistics come from the extract, not from the scored customers.
    extract = pd.read_parquet(os.path.join(data, "datamart_rfm.parquet"))
    kept = extract[(extract[RAW] > 0).all(axis=1)]
    logs = np.log(kept[RAW].astype(float))
    metrics = rfm.rfm_metrics_job(spark, data).toPandas().set_index("customer_id")
    metrics = metrics[(metrics[RAW] > 0).all(axis=1)]
    assert sorted(got.customer_id) == sorted(metrics.index)
    mine = got.set_index("customer_id").sort_index()
    for col, z in zip(RAW, segments.RFM_Z):
        want = (np.log(metrics[col].astype(float)) - logs[col].mean()) / logs[col].std(ddof=0)
        assert np.allclose(mine[z], want.sort_index(), atol=1e-9)


def test_segment_tier_crosstab_counts(spark, data):
    cross = segments.segment_tier_crosstab_job(spark, data).toPandas()
    kept = segments.segments_from_invoices_job(spark, data).toPandas()
    tiers = rfm.rfm_scores_job(spark, data).toPandas()[["customer_id", "rfm_level"]]
    assert cross.customers.sum() == len(kept)
    want = kept.merge(tiers, on="customer_id").groupby("rfm_level").size()
    assert cross.groupby("rfm_level").customers.sum().sort_index().tolist() == want.sort_index().tolist()
    per_cluster = cross.groupby("cluster").customers.sum().sort_index()
    assert per_cluster.tolist() == kept.groupby("cluster").size().sort_index().tolist()


def test_approximate_variants_stay_close(spark, data):
    exact = rfm.rfm_scores_job(spark, data).toPandas().set_index("customer_id").sort_index()
    approx = rfm.rfm_scores_approx_job(spark, data).toPandas().set_index("customer_id").sort_index()
    assert list(approx.index) == list(exact.index)
    # Fewer customers than the sketch accuracy: the approximate edges are actual values near the exact ones.
    assert (approx[["r", "f", "m"]] - exact[["r", "f", "m"]]).abs().max().max() <= 1

    ret = cohorts.calendar_cohort_retention_job(spark, data).toPandas()
    est = cohorts.approx_calendar_retention_job(spark, data).toPandas()
    both = ret.merge(est, on=["cohort_month", "cohort_index"], suffixes=("", "_est"))
    assert len(both) == len(ret)
    assert np.allclose(both.customers_est, both.customers, rtol=0.05, atol=0)
