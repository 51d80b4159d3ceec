"""K-means (Lloyd's algorithm) run as Spark aggregates, with elbow sweeps.

The points are cached in small cells of near ones, with their bounds and
sums.  Each iteration is one pass over the cells: an Arrow-batched
``mapInArrow`` step adds a cell as a whole where all its points have the same
nearest centre, and compares point by point only on the borders between
clusters (the filtering algorithm of Kanungo et al. 2002), for every k (the
centres travel with the task; they are at most the sum of the k values).  A
``groupBy(k, cluster)`` then sums members, costs and coordinates.  A whole elbow sweep (say k = 1..20) runs in the
same passes, so 20 fits cost about as many passes as the slowest one.

A pass serves many iterations.  While the centres stay within a certain reach,
only points close to a border between clusters can change sides.  The pass
returns these few points (about ``OPEN`` for each k, however many there are in
all) beside the sums of all others, and the driver goes on from there with the
same iterations that passes over all points would make, until a centre leaves
its reach or nothing changes any more.
Keeping the centres out of generated code also means no Java compile per
iteration.

Properties the results keep:

* Fixed point.  Iteration stops only when the new centres equal the old
  ones exactly, so every point's nearest centre is its own cluster's and
  every centre is its members' mean.
* Repeatable.  Coordinates are summed as exact decimals, so centres depend
  neither on partitioning nor on the order Spark merges partial results
  in; the start is chosen from a hash of the seed and the point values.
* Stable labels.  Centres are kept sorted by their coordinates, so cluster
  0 is the one with the smallest first coordinate, and a point equally
  near two centres goes to the lower number.
* No empty cluster while enough distinct points exist: an emptied centre
  moves to the point farthest from its own centre.

Start: k-means++ (Arthur and Vassilvitskii 2007) over a bounded candidate
set - the points with the smallest seeded hash - in the spirit of
k-means|| (Bahmani et al. 2012), which also seeds from a small sample.
Lloyd's iterations then run to convergence on that sample alone (NumPy on
the driver, at most ``WARM_SAMPLE`` points with the smallest seeded hash),
and the full data only polishes
the result.  Sample centres sit close to the full-data fixed point, so the
passes over all points - the cost that grows with the data - drop from
dozens to a few.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal, getcontext

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATES = 4096
WARM_SAMPLE = 32768

#: Points near borders that a pass returns for each k, about.
OPEN = 32768


@dataclass
class KMeansFit:
    """A fitted k-means result for one k."""

    k: int
    columns: tuple[str, ...]
    centres: list[tuple[float, ...]]
    sizes: list[int] = field(default_factory=list)
    costs: list[float] = field(default_factory=list)
    iterations: int = 0
    converged: bool = False

    @property
    def cost(self) -> float:
        return float(sum(self.costs))

    def rows(self) -> list[tuple]:
        return [
            (self.k, j, *c, self.sizes[j], self.costs[j]) for j, c in enumerate(self.centres)
        ]


def squared_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the point in ``cols`` to ``centre``."""
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d, c)``: squared distance to and number of the nearest centre.

    Structs compare by distance and then by number, so ties go to the lower
    number.
    """
    return F.array_min(
        F.array(
            *[
                F.struct(squared_distance(cols, ctr).alias("d"), F.lit(j).alias("c"))
                for j, ctr in enumerate(centres)
            ]
        )
    )


def assign_clusters(
    df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]], cluster: str = "cluster",
    distance: str | None = None,
) -> DataFrame:
    """Label each row with its nearest centre (and optionally the distance to it)."""
    near = nearest(cols, centres)
    out = df.withColumn("_near", near).withColumn(cluster, F.col("_near.c").cast("int"))
    if distance:
        out = out.withColumn(distance, F.sqrt(F.col("_near.d")))
    return out.drop("_near")


def _points(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()


def _candidates(points: DataFrame, cols: Sequence[str], seed: int, limit: int) -> np.ndarray:
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    rows = points.select(h.alias("_h"), *cols).orderBy("_h", *cols).limit(limit).collect()
    seen: dict[tuple, None] = {}
    for r in rows:
        seen.setdefault(tuple(float(r[c]) for c in cols), None)
    return np.array(list(seen), dtype=float).reshape(len(seen), len(cols))


def kmeans_plus_plus(cands: np.ndarray, k: int, seed: int) -> list[tuple[float, ...]]:
    """k-means++ start over distinct candidate points (at most their number)."""
    if len(cands) == 0:
        return []
    rng = np.random.default_rng([int(seed), int(k)])
    chosen = [0]
    d2 = ((cands - cands[0]) ** 2).sum(axis=1)
    while len(chosen) < min(k, len(cands)):
        total = d2.sum()
        if total <= 0:
            break
        nxt = int(rng.choice(len(cands), p=d2 / total))
        chosen.append(nxt)
        d2 = np.minimum(d2, ((cands - cands[nxt]) ** 2).sum(axis=1))
    return [tuple(float(v) for v in cands[i]) for i in chosen]


def sample_lloyd(cands: np.ndarray, start: list[tuple[float, ...]], max_iter: int = 300) -> list[tuple[float, ...]]:
    """Lloyd's iterations on the warm-start sample, from ``start``; sorted centres.

    An emptied centre moves to the sample point farthest from its nearest
    centre, as on the full data.  Only a warm start: the full-data passes
    decide the fixed point.
    """
    if len(cands) == 0 or not start:
        return sorted(start)
    centres = np.array(sorted(start), dtype=float)
    sq = (cands * cands).sum(axis=1)
    for _ in range(max_iter):
        k = len(centres)
        d2 = sq[:, None] - 2.0 * cands @ centres.T + (centres * centres).sum(axis=1)[None, :]
        labels = d2.argmin(axis=1)
        counts = np.bincount(labels, minlength=k)
        sums = np.stack([np.bincount(labels, weights=cands[:, i], minlength=k) for i in range(cands.shape[1])], axis=1)
        new = centres.copy()
        filled = counts > 0
        new[filled] = sums[filled] / counts[filled][:, None]
        if not filled.all():
            nearest_d2 = d2[np.arange(len(cands)), labels]
            order = np.argsort(-nearest_d2, kind="stable")
            for j, far in zip(np.flatnonzero(~filled), order):
                new[j] = cands[far]
        new = np.array(sorted(set(map(tuple, new))), dtype=float)
        if len(new) < k:
            return [tuple(float(v) for v in c) for c in new]
        if np.array_equal(new, centres):
            break
        centres = new
    return [tuple(float(v) for v in c) for c in centres]


def _farthest(points: DataFrame, cols: Sequence[str], centres: list[tuple[float, ...]], n: int) -> list[tuple]:
    """The ``n`` distinct points farthest from their nearest centre (positive distance only)."""
    near = nearest(cols, centres)
    rows = (
        points.select(*cols, near["d"].alias("_d"))
        .where(F.col("_d") > 0)
        .groupBy(*cols)
        .agg(F.max("_d").alias("_d"))
        .orderBy(F.desc("_d"), *cols)
        .limit(n)
        .collect()
    )
    return [tuple(float(r[c]) for c in cols) for r in rows]


#: Fractions of a unit in which the digits after the point are summed.
FRACTION = 1 << 40

#: Points that are worth a task of their own, points sorted into cells at once, and points of a cell at most.
TASK, BLOCK, CELL = 1 << 14, 1 << 17, 64


def _parts(x: np.ndarray) -> np.ndarray:
    """Each coordinate as its nearest whole number and a fixed-point rest.

    Both are summed as integers, so the totals don't depend on how the points
    are spread over cells, batches and tasks.
    """
    whole = np.rint(x)
    return np.stack((whole, np.rint((x - whole) * FRACTION)), 2).reshape(len(x), 2 * x.shape[1]).astype(np.int64)


def cell_order(x: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points that puts near ones side by side, and where in it each cell starts.

    The points are halved at the median of the column that varies most, until
    a cell has at most ``size`` of them.
    """
    order, pending, starts = np.arange(len(x)), [(0, len(x))], []
    while pending:
        a, b = pending.pop()
        if b - a <= size:
            starts.append(a)
            continue
        part, middle = x[order[a:b]], (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(part[:, part.var(axis=0).argmax()], middle)]
        pending += [(a + middle, b), (a, a + middle)]
    return order, np.array(starts)


def _part_names(cols: Sequence[str]) -> list[str]:
    return [f"{part}{i}" for i in range(len(cols)) for part in ("_w", "_f")]


def _cells(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The points in cells of near ones: bounds, mean, squared distances to the mean, exact sums and the points themselves.

    They are dealt anew, since a table in one piece would keep every pass in one task.
    """
    import pyarrow as pa

    n, width = points.count(), len(cols)
    tasks = min(-(-n // TASK), max(points.sparkSession.sparkContext.defaultParallelism, -(-n // (2 * BLOCK))))
    names = ["n", "spread", *[f"{kind}{i}" for kind in ("low", "high", "mean") for i in range(width)], *_part_names(cols), "points"]

    def cut(x: np.ndarray) -> pa.RecordBatch:
        order, starts = cell_order(x, CELL)
        x = x[order]
        sizes = np.diff(np.append(starts, len(x)))
        mean = np.add.reduceat(x, starts) / sizes[:, None]
        spread = np.add.reduceat(((x - np.repeat(mean, sizes, axis=0)) ** 2).sum(axis=1), starts)
        numbers = [*np.minimum.reduceat(x, starts).T, *np.maximum.reduceat(x, starts).T, *mean.T, *np.add.reduceat(_parts(x), starts).T]
        held = [x[a : a + m].tobytes() for a, m in zip(starts, sizes)]
        return pa.RecordBatch.from_arrays(
            [pa.array(sizes), pa.array(spread), *[pa.array(v.copy()) for v in numbers], pa.array(held, pa.binary())], names=names
        )

    def run(batches):
        waiting, rows = [], 0
        for rb in batches:
            waiting.append(np.column_stack([rb.column(i).to_numpy(zero_copy_only=False) for i in range(width)]))
            rows += rb.num_rows
            if rows >= BLOCK:
                yield cut(np.concatenate(waiting))
                waiting, rows = [], 0
        if rows:
            yield cut(np.concatenate(waiting))

    types = ["long", "double", *["double"] * (3 * width), *["long"] * (2 * width), "binary"]
    return points.repartition(max(tasks, 1)).mapInArrow(run, ", ".join(f"{c} {t}" for c, t in zip(names, types)))


def possible_centres(low: np.ndarray, high: np.ndarray, centres: np.ndarray, reach: np.ndarray | None = None) -> np.ndarray:
    """For each cell, given by its bounds, which centres may be the nearest one of a point in it.

    With ``reach`` also those that may become it while no centre moves farther than its reach.

    The difference of a point's squared distances to two centres is linear, so
    its largest value in a cell follows from that in the middle.  What
    rounding could turn around counts as possible.
    """
    middle, half = (low + high) / 2, (high - low) / 2
    d2 = ((middle[:, None, :] - centres[None]) ** 2).sum(axis=2)
    best = d2.argmin(axis=1)
    turn = 2 * (np.abs(centres[None] - centres[best][:, None, :]) * half[:, None, :]).sum(axis=2)
    size = (half**2).sum(axis=1) + 1e-5 * (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=1)
    allowed = turn + 1e-9 * (d2 + size[:, None])
    if reach is not None:
        away = np.sqrt(d2) + np.sqrt((half**2).sum(axis=1))[:, None]
        allowed += (reach + reach[best][:, None]) * (away + away[np.arange(len(d2)), best][:, None])
    return d2 - d2[np.arange(len(d2)), best][:, None] <= allowed


def _nearest_of(
    x: np.ndarray, cell: np.ndarray, possible: np.ndarray, centres: np.ndarray, reach: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each point's nearest centre (ties to the lower number), the squared distance to it, and whether it is open.

    An open point may get another nearest centre while no centre moves farther than its ``reach``.
    """
    label, best, is_open = np.zeros(len(x), np.int64), np.full(len(x), np.inf), np.zeros(len(x), dtype=bool)
    compared = []
    # The possible centres of each cell first, in ascending order.
    ranked, counts = np.argsort(~possible, axis=1, kind="stable"), possible.sum(axis=1)
    for turn in range(int(counts.max(initial=0))):
        at = np.flatnonzero(counts[cell] > turn)
        centre = ranked[cell[at], turn]
        d2 = np.zeros(len(at))
        for i in range(x.shape[1]):
            diff = x[at, i] - centres[centre, i]
            d2 = d2 + diff * diff
        closer = d2 < best[at]
        label[at[closer]], best[at[closer]] = centre[closer], d2[closer]
        compared.append((at, centre, d2))
    for at, centre, d2 in compared if reach is not None else ():
        own = label[at]
        moves = (reach[centre] + reach[own]) * (np.sqrt(d2) + np.sqrt(best[at])) + 1e-12 * d2
        is_open[at[(centre != own) & (d2 - best[at] <= moves)]] = True
    return label, best, is_open


def _batch_sums(cols: tuple[str, ...], plan: list[tuple[int, list[tuple[float, ...]]]], reaches: dict[int, np.ndarray]):
    """Arrow function: per run of cells and cluster of every k, the points, their cost and coordinate sums.

    A cell with one possible centre is added as a whole.  Only in the others,
    on the borders between clusters, is each point compared with centres.
    Open points are in no sum but in a row of their own, with cluster -1.
    """
    import pyarrow as pa

    width, fits = len(cols), [(k, np.array(c, dtype=float)) for k, c in plan]
    names = ["k", "cluster", "n", "cost", *_part_names(cols), "points"]

    def run(batches):
        for rb in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            n, spread, *numbers = [rb.column(i).to_numpy(zero_copy_only=False) for i in range(2 + 5 * width)]
            low, high, mean = (np.column_stack(numbers[i * width : (i + 1) * width]) for i in range(3))
            sums = np.column_stack(numbers[3 * width :])
            x = np.frombuffer(b"".join(rb.column(2 + 5 * width).to_pylist())).reshape(-1, width)
            cell, parts = np.repeat(np.arange(len(n)), n), _parts(x)
            for k, centres in fits:
                reach = reaches.get(k)
                possible = possible_centres(low, high, centres, reach)
                mixed = possible.sum(axis=1) > 1
                own = possible.argmax(axis=1)[~mixed]
                away = ((mean[~mixed] - centres[own]) ** 2).sum(axis=1)
                at = np.flatnonzero(mixed[cell])
                label, d2, is_open = _nearest_of(x[at], cell[at], possible, centres, reach)
                label = np.concatenate((own, np.where(is_open, -1, label)))
                order = np.argsort(label, kind="stable")
                found, starts = np.unique(label[order], return_index=True)
                total = lambda whole, single: np.add.reduceat(np.concatenate((whole, single))[order], starts)
                columns = [np.full(len(found), k), found, total(n[~mixed], np.ones(len(at), np.int64))]
                cost = total(spread[~mixed] + n[~mixed] * away, d2)
                held = pa.array([x[at[is_open]].tobytes() if c < 0 else None for c in found], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(v) for v in columns], pa.array(cost),
                     *[pa.array(v.copy()) for v in total(sums[~mixed], parts[at]).T], held],
                    names=names,
                )

    return run


def _iteration_sums(cells: DataFrame, cols: tuple[str, ...], plan, reaches: dict[int, np.ndarray] | None = None) -> DataFrame:
    """One Lloyd pass for every k of ``plan``: ``(k, cluster, n, cost, _w0, _f0, .., points)`` rows.

    Each run of cells gives one row per cluster, so little is shuffled.  With
    ``reaches`` the points that are open within them come in ``points``, in a row with cluster -1.
    """
    parts = _part_names(cols)
    schema = "k long, cluster long, n long, cost double, " + ", ".join(f"{p} long" for p in parts)
    sums = cells.mapInArrow(_batch_sums(cols, plan, reaches or {}), schema + ", points binary")
    return sums.groupBy("k", "cluster").agg(
        F.sum("n").alias("n"),
        F.sum("cost").alias("cost"),
        *[F.sum(F.col(p).cast("decimal(28,0)")).alias(p) for p in parts],
        F.collect_list("points").alias("points"),
    )


def centre_reaches(sample: np.ndarray, centres: np.ndarray, share: float, moved: np.ndarray | None = None) -> np.ndarray:
    """How far each centre may move while no more than about ``share`` of the points can change sides.

    Reaches are in proportion to how far the centres ``moved`` in the last
    pass, since they mostly go on that way, and at first to how well the
    sample tells their place.
    """
    k, rows = len(centres), np.arange(len(sample))
    if k == 1:
        return np.zeros(1)
    distance = np.sqrt(_squared_distances(sample, centres))
    own = distance.argmin(axis=1)
    near = distance[rows, own]
    between = _squared_distances(centres, centres) + np.diag(np.full(k, np.inf))
    scale = np.sqrt(np.bincount(own, near**2, k) + between.min(axis=1) / 16) / (np.bincount(own, minlength=k) + 1)
    if moved is not None and moved.any():
        scale = moved + 0.05 * (moved / scale).max() * scale
    factor = (distance - near[:, None]) / (scale + scale[own][:, None])
    factor[rows, own] = np.inf
    factor = factor.min(axis=1)
    at = min(int(share * len(factor)), len(factor) - 1)
    return scale * np.partition(factor, at)[at] * 0.999


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d2 = np.zeros((len(x), len(centres)))
    for i in range(x.shape[1]):
        diff = x[:, i, None] - centres[None, :, i]
        d2 += diff * diff
    return d2


class _PassResult:
    """What a pass found for one k: sums of the settled points of each cluster, and the open points."""

    def __init__(self, rows: list, k: int, cols: tuple[str, ...]) -> None:
        names = _part_names(cols)
        self.n, self.cost, self.sums = np.zeros(k, np.int64), np.zeros(k), [[0] * len(names) for _ in range(k)]
        self.x = np.zeros((0, len(cols)))
        for r in rows:
            if r["cluster"] < 0:
                # In a fixed order, so that costs don't depend on how the tasks ended.
                self.x = np.frombuffer(b"".join(sorted(r["points"]))).reshape(-1, len(cols))
            else:
                self.n[r["cluster"]], self.cost[r["cluster"]] = r["n"], r["cost"]
                self.sums[r["cluster"]] = [int(r[p]) for p in names]
        # Sums of the open points by cluster; at first all of them count as members of the first one.
        self.parts, self.label = _parts(self.x), np.zeros(len(self.x), np.int64)
        self.added = np.zeros((k, len(names)), np.int64)
        self.added[0] = self.parts.sum(axis=0)
        self.columns = np.ascontiguousarray(self.x.T)

    def step(self, centres: list[tuple[float, ...]]) -> tuple[np.ndarray, np.ndarray, list[tuple[float, ...]]]:
        """Members, cost (at the centres of the pass) and mean of each cluster; without members its centre stays."""
        k = len(centres)
        label, best = np.zeros(len(self.x), np.int64), np.full(len(self.x), np.inf)
        for j, centre in enumerate(centres):
            d2 = np.zeros(len(self.x))
            for column, c in zip(self.columns, centre):
                diff = column - c
                d2 += diff * diff
            label[d2 < best] = j
            np.minimum(best, d2, out=best)
        sizes = self.n + np.bincount(label, minlength=k)
        cost = self.cost + np.bincount(label, best, k)
        changed = np.flatnonzero(label != self.label)
        np.subtract.at(self.added, self.label[changed], self.parts[changed])
        np.add.at(self.added, label[changed], self.parts[changed])
        self.label = label
        means = []
        for j, centre in enumerate(centres):
            total, n = [Decimal(a + int(b)) for a, b in zip(self.sums[j], self.added[j])], Decimal(int(sizes[j]))
            means.append(tuple(float((w + f / FRACTION) / n) for w, f in zip(total[::2], total[1::2])) if n else centre)
        return sizes, cost, means

    def further(self, start: list[tuple[float, ...]], means: list[tuple[float, ...]], reach: np.ndarray) -> list[tuple[float, ...]]:
        """Iterate from ``means`` until nothing changes, a cluster is empty or a centre is out of ``reach`` of ``start``."""
        while (np.sqrt(((np.array(means) - np.array(start)) ** 2).sum(axis=1)) <= reach).all():
            sizes, _, new = self.step(means)
            if new == means or not sizes.all():
                break
            means = new
        return means


def kmeans_sweep(
    df: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int],
    seed: int = 1,
    max_iter: int | None = None,
    candidates: int = CANDIDATES,
    warm_sample: int = WARM_SAMPLE,
) -> dict[int, KMeansFit]:
    """Fit k-means for every k in ``ks`` on the rows of ``df`` (nulls dropped).

    All k iterate in the same passes over the data; each k stops at its own
    fixed point.  With ``max_iter``, a k that needs more passes is an error.
    """
    cols = tuple(cols)
    getcontext().prec = 40
    points = _points(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    cells = _cells(points, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        warm = _candidates(points, cols, seed, max(candidates, warm_sample))
        cands, share = warm[:candidates], OPEN / max(points.count(), 1)
        active: dict[int, list[tuple[float, ...]]] = {}
        fits: dict[int, KMeansFit] = {}
        for k in sorted(set(int(k) for k in ks)):
            start = sample_lloyd(warm, kmeans_plus_plus(cands, k, seed))
            if len(start) < k and start:
                start += _farthest(points, cols, start, k - len(start))
            active[k] = sorted(start)
            fits[k] = KMeansFit(k, cols, [])
        iteration, moved = 0, {}
        while active:
            if iteration == max_iter:
                raise RuntimeError(f"k-means has not converged after {max_iter} passes for k = {sorted(active)}")
            iteration += 1
            plan = [(k, c) for k, c in active.items() if c]
            if not plan:
                break
            reaches = {k: centre_reaches(warm, np.array(c), share, moved.get(k)) for k, c in plan}
            by_k: dict[int, list] = {}
            for r in _iteration_sums(cells, cols, plan, reaches).collect():
                by_k.setdefault(int(r["k"]), []).append(r)
            for k in list(active):
                centres = active[k]
                found = _PassResult(by_k.get(k, []), len(centres), cols)
                sizes, costs, means = found.step(centres)
                if sizes.all() and sorted(means) == centres:
                    fit = fits[k]
                    fit.centres = centres
                    fit.sizes = sizes.tolist()
                    fit.costs = costs.tolist()
                    fit.iterations = iteration
                    fit.converged = True
                    del active[k]
                    continue
                if sizes.all():
                    means = found.further(centres, means, reaches[k])
                kept = sorted({m for m, n in zip(means, sizes) if n})
                if len(kept) < k and kept:
                    kept = sorted(set(kept + _farthest(points, cols, kept, k - len(kept))))
                active[k] = kept
                way = {m: sum((a - b) ** 2 for a, b in zip(m, c)) ** 0.5 for m, c in zip(means, centres)}
                moved[k] = np.array([way.get(c, 0.0) for c in kept])
        for k, centres in active.items():
            fits[k].centres = centres
            fits[k].iterations = iteration
        return fits
    finally:
        cells.unpersist()
        points.unpersist()


def kmeans_fit(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1, max_iter: int | None = None) -> KMeansFit:
    """Fit one k-means model; see ``kmeans_sweep``."""
    return kmeans_sweep(df, cols, [k], seed, max_iter)[k]


def fits_table(df: DataFrame, fits: dict[int, KMeansFit], centre_cols: Sequence[str]) -> DataFrame:
    """``(k, cluster, *centre_cols, size, cost)`` rows of fitted sweeps (a small table)."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("k", T.IntegerType()), T.StructField("cluster", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in centre_cols]
        + [T.StructField("size", T.LongType()), T.StructField("cost", T.DoubleType())]
    )
    rows = [r for k in sorted(fits) for r in fits[k].rows()]
    return df.sparkSession.createDataFrame(rows, schema)
