"""K-means jobs on the given tables, checked by brute force in NumPy.

Which fixed point k-means reaches is open, so these tests check what makes
a result a fixed point: every point's nearest centre (ties to the lower
number) is its own, every centre is its members' mean, sizes and costs add
up, and k = 1 costs n times the number of scaled columns.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from shopsight.operators import kmeans
from shopsight.operators.kmeans import kmeans_sweep
from shopsight.plans import segments


def _check_fixed_point(x: np.ndarray, centres: np.ndarray, sizes, costs) -> None:
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    labels = d2.argmin(axis=1)
    k = len(centres)
    assert np.bincount(labels, minlength=k).tolist() == list(sizes)
    for j in range(k):
        assert np.allclose(x[labels == j].mean(axis=0), centres[j], rtol=0, atol=1e-9)
        assert costs[j] == pytest.approx(d2[labels == j, j].sum(), rel=1e-9, abs=1e-9)
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rfm_elbow_is_a_fixed_point_for_every_k(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    x = segments.log_standardize_rfm_job(spark, data).toPandas()[segments.RFM_Z].to_numpy(float)
    elbow = segments.rfm_elbow_job(spark, data).toPandas()
    assert sorted(elbow.k.unique()) == list(range(1, 11))
    for k, part in elbow.sort_values(["k", "cluster"]).groupby("k"):
        assert part.cluster.tolist() == list(range(k))
        _check_fixed_point(x, part[segments.RFM_C].to_numpy(float), part["size"], part["cost"].tolist())
    one = elbow[elbow.k == 1].iloc[0]
    assert one["cost"] == pytest.approx(len(x) * 3, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rfm_segments_labels_match_their_centres(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    seg = segments.rfm_segments_job(spark, data).toPandas()
    assert seg.customer_id.is_unique
    x = seg[segments.RFM_Z].to_numpy(float)
    centres = seg.groupby("cluster")[segments.RFM_Z].mean().sort_index().to_numpy(float)
    assert len(centres) == 3
    labels = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (labels == seg.cluster.to_numpy()).all()
    again = segments.rfm_segments_job(spark, data).toPandas()
    merged = seg.merge(again, on="customer_id")
    assert (merged.cluster_x == merged.cluster_y).all()


def test_polishing_passes_reach_a_fixed_point_from_a_small_warm_sample(spark, test_data_dir):
    data = os.path.join(test_data_dir, "sf0.01")
    points = segments.log_standardize_rfm_job(spark, data).select(*segments.RFM_Z)
    x = points.toPandas().to_numpy(float)
    # 64 warm-start points out of about 1,000 leave real work for the full passes.
    fits = kmeans_sweep(points, segments.RFM_Z, [2, 5, 8], seed=7, candidates=64, warm_sample=64)
    for k, fit in fits.items():
        assert fit.converged and len(fit.centres) == k
        _check_fixed_point(x, np.array(fit.centres), fit.sizes, fit.costs)
    again = kmeans_sweep(points.repartition(6), segments.RFM_Z, [5], seed=7, candidates=64, warm_sample=64)[5]
    assert again.centres == fits[5].centres


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_longer_and_wider_elbows_are_fixed_points(spark, test_data_dir, folder):
    data = os.path.join(test_data_dir, folder)
    rfm_points = segments.log_standardize_rfm_job(spark, data).toPandas()[segments.RFM_Z].to_numpy(float)
    rfmt_points = segments.log_standardize_rfmt_job(spark, data).toPandas()[segments.RFMT_Z].to_numpy(float)
    raw = pd.read_parquet(os.path.join(data, "datamart_rfm.parquet"))
    raw_points = raw[["recency", "frequency", "monetary_value"]].to_numpy(float)
    cases = [
        (segments.rfm_elbow_20_job, rfm_points, segments.RFM_C, 20),
        (segments.rfmt_elbow_job, rfmt_points, segments.RFMT_C, 10),
        (segments.rfm_elbow_raw_job, raw_points, segments.RFM_C, 20),
    ]
    for job, x, c_cols, top in cases:
        elbow = job(spark, data).toPandas()
        assert sorted(elbow.k.unique()) == list(range(1, top + 1))
        for k, part in elbow.sort_values(["k", "cluster"]).groupby("k"):
            assert part.cluster.tolist() == list(range(k))
            _check_fixed_point(x, part[c_cols].to_numpy(float), part["size"], part["cost"].tolist())
    one = elbow[elbow.k == 1].iloc[0]
    assert one["cost"] == pytest.approx(len(raw_points) * raw_points.var(axis=0).sum(), rel=1e-9)


def test_a_pass_is_shared_by_tasks_and_compares_points_on_borders_only(spark):
    cols = ("a", "b")
    points = spark.range(60_000, numPartitions=1).selectExpr("round(randn(1), 2) AS a", "1000 * randn(2) AS b")
    x = points.toPandas().to_numpy(float)
    cells = kmeans._cells(points, cols)
    assert cells.rdd.getNumPartitions() > 1
    centres = sorted([(0.0, -900.0), (0.0, 0.0), (0.25, 0.0), (1.0, 900.0)])
    d2 = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(axis=2)
    label = d2.argmin(axis=1)
    got = kmeans._iteration_sums(cells, cols, [(4, centres)]).toPandas().sort_values("cluster")
    assert got.n.tolist() == np.bincount(label).tolist()
    assert np.allclose(got.cost, np.bincount(label, d2.min(axis=1)), rtol=1e-9)
    for i in range(2):
        total = got[f"_w{i}"].astype(float) + got[f"_f{i}"].astype(float) / kmeans.FRACTION
        assert np.allclose(total, np.bincount(label, x[:, i]), rtol=0, atol=1e-5)
    bounds = cells.select("low0", "low1", "high0", "high1").toPandas().to_numpy(float)
    apart = np.array([(0.0, -900.0), (0.0, 900.0)])
    assert (kmeans.possible_centres(bounds[:, :2], bounds[:, 2:], apart).sum(axis=1) == 1).mean() > 0.8


def test_cells_of_unscaled_values_keep_every_nearest_centre():
    rng = np.random.default_rng(3)
    x = np.column_stack((rng.integers(0, 700, 50_000), rng.integers(1, 90, 50_000), np.round(np.exp(rng.normal(6, 3, 50_000)), 2)))
    order, starts = kmeans.cell_order(x, kmeans.CELL)
    x, sizes = x[order], np.diff(np.append(starts, len(x)))
    assert sizes.max() <= kmeans.CELL and sorted(order) == list(range(len(x)))
    centres = np.array(sorted(map(tuple, x[rng.choice(len(x), 20, replace=False)])))
    possible = kmeans.possible_centres(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts), centres)
    nearest = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert possible[np.repeat(np.arange(len(sizes)), sizes), nearest].all()
    assert possible.mean() < 0.25


def test_a_pass_serves_many_iterations(spark, monkeypatch):
    # Only a twentieth of the points may come back from a pass.
    monkeypatch.setattr(kmeans, "OPEN", 1_000)
    points = spark.range(20_000, numPartitions=4).selectExpr("round(exp(2 * randn(5)), 2) AS a", "round(100 * rand(6)) AS b")
    x = points.toPandas().to_numpy(float)
    fit = kmeans_sweep(points, ["a", "b"], [8], candidates=64, warm_sample=256)[8]
    _check_fixed_point(x, np.array(fit.centres), fit.sizes, fit.costs)
    assert fit.iterations <= 15
