"""Feature learning on the model-ready rows: per-series z-scores, variance-targeted
PCA and k-means market regimes.

Fitting is distributed work over all pooled rows; only the fitted
parameters (a 10 x 10 loading matrix, three centroids) reach the driver.
Scores and regime labels are then plain column expressions, so they are
added to the rows without a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that the k-means starts are drawn from at most, and steps taken on these alone at most.
START_ROWS, SAMPLE_STEPS = 20_000, 1000
# Points near a border between clusters that a pass of k-means brings along per start, about.
BORDER_POINTS = 50_000

# Model-ready inputs of scaling and PCA (the label is excluded), in the
# order the standardized columns are listed.
SCALED_INPUTS = ["close", "log_return", "vol_30", "log_return_10", "sma_7", "sma_21",
                 "boll_upper", "boll_lower", "rsi_14", "sentiment"]


def standardize(df: DataFrame, cols: Sequence[str] = tuple(SCALED_INPUTS), by: Sequence[str] = ("series_id",),
                prefix: str = "z_") -> DataFrame:
    """``(x - mean) / population deviation`` per group; 0 where the deviation is 0.

    Means and deviations are window aggregates on the series partition.
    """
    w = Window.partitionBy(*by)
    out = df
    for c in cols:
        m = F.avg(c).over(w)
        s = F.stddev_pop(c).over(w)
        out = out.withColumn(f"{prefix}{c}", F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s))
    return out


class VariancePCA:
    """Principal components keeping the fewest whose cumulative share exceeds ``variance``."""

    def __init__(self, loadings: np.ndarray, shares: np.ndarray, k: int, inputs: Sequence[str]):
        self.loadings = loadings
        self.shares = shares
        self.k = k
        self.inputs = list(inputs)

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str], variance: float = 0.9) -> "VariancePCA":
        inputs = list(inputs)
        vec = VectorAssembler(inputCols=inputs, outputCol="__x", handleInvalid="error").transform(df.select(*inputs))
        model = PCA(k=len(inputs), inputCol="__x", outputCol="__pc").fit(vec)
        loadings = model.pc.toArray().copy()
        # Make each component's largest loading (in absolute value) positive.
        for j in range(loadings.shape[1]):
            i = int(np.argmax(np.abs(loadings[:, j])))
            if loadings[i, j] < 0:
                loadings[:, j] = -loadings[:, j]
        shares = np.asarray(model.explainedVariance.toArray(), dtype=float)
        cumulative = np.cumsum(shares)
        k = int(np.argmax(cumulative > variance)) + 1 if (cumulative > variance).any() else len(inputs)
        return cls(loadings, shares, k, inputs)

    def score(self, j: int) -> Column:
        """Score on component ``j`` (1-based): the input vector dotted with its loadings."""
        terms = [F.col(c) * F.lit(float(self.loadings[i, j - 1])) for i, c in enumerate(self.inputs)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total

    def add_scores(self, df: DataFrame, prefix: str = "pc_") -> DataFrame:
        return df.select("*", *[self.score(j).alias(f"{prefix}{j}") for j in range(1, self.k + 1)])

    def summary(self, spark) -> DataFrame:
        cum = np.cumsum(self.shares)
        rows = [(j, float(self.shares[j - 1]), float(cum[j - 1])) for j in range(1, self.k + 1)]
        return spark.createDataFrame(rows, "component int, share double, cumulative double")


def long_scores(df: DataFrame, pca: VariancePCA, keys: Sequence[str] = ("series_id", "date")) -> DataFrame:
    """``keys, component, score`` for components 1..k."""
    pairs = F.array(*[F.struct(F.lit(j).alias("component"), pca.score(j).alias("score"))
                      for j in range(1, pca.k + 1)])
    return df.select(*keys, F.inline(pairs))


def plus_plus(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres drawn far from each other, then moved by the sample alone so that few passes over all rows remain."""
    rng = np.random.default_rng(seed)
    centers = sample[[rng.integers(len(sample))]]
    while len(centers) < k:
        far = nearest(sample, centers)[1]
        centers = np.vstack([centers, sample[rng.choice(len(sample), p=far / far.sum())]])
    before = None
    for _ in range(SAMPLE_STEPS):
        own = nearest(sample, centers)[0]
        if before is not None and (own == before).all():
            break
        n, sums = np.bincount(own, minlength=k)[:, None], np.stack([np.bincount(own, column, k) for column in sample.T], 1)
        before, centers = own, np.where(n > 0, sums / np.maximum(n, 1), centers)
    return centers[np.lexsort(centers.T[::-1])]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """A row per centre with each point's squared distance. NumPy is slow at adding up many short rows, so whole columns are added."""
    return np.stack([sum((column - v) ** 2 for column, v in zip(points.T, c)) for c in centers])


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre (ties to the lower number) and its squared distance."""
    far = squared_distances(points, centers)
    own, least = np.zeros(len(points), dtype=np.intp), far[0]
    for j in range(1, len(far)):
        own[far[j] < least] = j
        least = np.minimum(least, far[j])
    return own, least


def safe_move(sample: np.ndarray, centers: np.ndarray, share: float) -> float:
    """How far centres may move so that only about this share of all points can change its cluster."""
    far = np.sort(np.sqrt(squared_distances(sample, centers)), 0)
    gaps = np.sort(far[1] - far[0]) / 2
    # below a hundred points of the sample, the share grows in proportion to the move
    at = min(max(share, 100 / len(gaps)), 1.0)
    return float(gaps[int(at * (len(gaps) - 1))] * min(share / at, 1.0))


def fixed_points(points: DataFrame, starts: list[np.ndarray], sample: np.ndarray, rows: int,
                 border_points: int = BORDER_POINTS) -> list[tuple[np.ndarray, float]]:
    """Final centres and cost of each start, once no point changes its cluster any more.

    A pass over all ``rows`` points serves many steps. While no centre has moved farther than ``safe_move``, only
    points near a border between clusters can change sides. All others are summed up per cluster; about
    ``border_points`` per start come along, and the steps are taken on these until they settle. If a centre has then moved
    farther, another pass goes on from there; as each step lowers the cost, this ends. ``sample`` serves only to
    choose that distance. A cluster that becomes empty goes on from the point farthest from its centre. Starts that
    meet at the same centres go on as one.
    """
    cols, k = points.columns, len(starts[0])
    names = [f"x{c}" for c in range(len(cols))]
    schema = pa.schema([("start", pa.int32()), ("kind", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("cost", pa.float64()),
                        *((c, pa.float64()) for c in names)])
    border_row, sum_row, far_row = range(3)
    now, done = {c.tobytes(): c for c in starts}, []
    while now:
        fits = [(centers, safe_move(sample, centers, border_points / max(rows, 1))) for centers in now.values()]

        def step(batches: Iterator[pa.RecordBatch], fits=fits) -> Iterator[pa.RecordBatch]:
            def table(i: int, kind: int, cluster: np.ndarray, n: np.ndarray, cost: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
                columns = [np.full(len(x), i), np.full(len(x), kind), cluster, n, cost, *x.T]
                return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, schema)], schema=schema)

            inner, sums, squares = np.zeros((len(fits), k)), np.zeros((len(fits), k, len(cols))), np.zeros((len(fits), k))
            most, farthest = np.full((len(fits), k), -1.0), np.zeros((len(fits), k, len(cols)))
            for batch in batches:
                if not len(batch):
                    continue
                x = np.stack([c.to_numpy() for c in batch.columns]).T
                length = (x ** 2).sum(1)
                for i, (centers, move) in enumerate(fits):
                    far = np.stack([sum((column - v) ** 2 for column, v in zip(x.T, c)) for c in centers])
                    own, least = far.argmin(0), np.sqrt(np.partition(far, 1, 0)[:2])
                    border = least[1] - least[0] <= 2 * move * (1 + 1e-9) + 1e-9
                    squares[i] += np.bincount(own, length, k)
                    inner[i] += np.bincount(own, ~border, k)
                    sums[i] += np.stack([np.bincount(own, column * ~border, k) for column in x.T], 1)
                    for j in range(k):
                        top = np.where(own == j, least[0], -1.0).argmax()
                        if own[top] == j and least[0, top] > most[i, j]:
                            most[i, j], farthest[i, j] = least[0, top], x[top]
                    different, n = np.unique(x[border], axis=0, return_counts=True)
                    yield table(i, border_row, np.zeros(len(n)), n, np.zeros(len(n)), different)
            for i in range(len(fits)):
                yield table(i, sum_row, np.arange(k), inner[i], squares[i], sums[i])
                yield table(i, far_row, np.arange(k), np.zeros(k), most[i], farthest[i])

        kinds = "start int, kind int, cluster int, n long, cost double, " + ", ".join(f"{c} double" for c in names)
        found = points.mapInArrow(step, kinds).toArrow()
        start, kind, cluster, n_rows, cost = (found[c].to_numpy() for c in ("start", "kind", "cluster", "n", "cost"))
        values = np.column_stack([found[c].to_numpy() for c in names])
        now = {}
        for i, (begun, move) in enumerate(fits):
            summed, edge, far = ((start == i) & (kind == v) for v in (sum_row, border_row, far_row))
            add = lambda x, own, weights: np.stack([np.bincount(own, weights * column, k) for column in x.T], 1)
            base_n, base = np.bincount(cluster[summed], n_rows[summed], k), add(values[summed], cluster[summed], 1.0)
            x, weights = np.asfortranarray(values[edge]), n_rows[edge].astype(float)
            centers, before = begun, None
            while True:
                own = nearest(x, centers)[0]
                if before is not None and (own == before).all():
                    break
                n = base_n + np.bincount(own, weights, k)
                before, centers = own, np.where(n[:, None] > 0, (base + add(x, own, weights)) / np.maximum(n, 1)[:, None], centers)
                if not n.all():
                    centers[int(n.argmin())] = values[far][cost[far].argmax()]
                    break
            if n.all() and np.sqrt(((centers - begun) ** 2).sum(1)).max() <= move:
                done.append((centers, cost[summed].sum() - float((n * (centers ** 2).sum(1)).sum())))
            else:
                now[centers.tobytes()] = centers
    return done


class Regimes:
    """k-means regimes: the lowest-cost of several seeded starts, each run until no row changes cluster."""

    def __init__(self, centers: np.ndarray, cols: Sequence[str], cost: float):
        order = np.argsort(centers[:, 0], kind="stable")
        self.centers = centers[order]
        self.cols = list(cols)
        self.cost = cost

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], k: int = 3, starts: int = 10, seed: int = 42) -> "Regimes":
        """Each start begins with k-means++ centres on a bounded sample; all starts share the passes over the
        rows. Raises ValueError if the rows have fewer than ``k`` different points."""
        cols = list(cols)
        points = df.select(*[F.col(c).cast("double") for c in cols]).persist()
        try:
            rows = points.count()
            share = min(1.0, 2 * START_ROWS / max(rows, 1))
            sample = np.array(points.sample(share, seed).limit(START_ROWS).collect(), dtype=float).reshape(-1, len(cols))
            if len(np.unique(sample, axis=0)) < k:
                sample = np.array(points.distinct().limit(START_ROWS).collect(), dtype=float).reshape(-1, len(cols))
            if len(np.unique(sample, axis=0)) < k:
                raise ValueError(f"k-means needs at least {k} different points")
            sample = np.asfortranarray(sample)
            fits = fixed_points(points, [plus_plus(sample, k, seed + i) for i in range(starts)], sample, rows)
        finally:
            points.unpersist()
        centers, cost = min(fits, key=lambda fit: fit[1])
        return cls(centers, cols, cost)

    def assign(self) -> Column:
        """Index of the nearest centroid (ties to the lower index), as a column expression."""
        dists = []
        for c in self.centers:
            d = None
            for i, col in enumerate(self.cols):
                term = (F.col(col) - F.lit(float(c[i]))) * (F.col(col) - F.lit(float(c[i])))
                d = term if d is None else d + term
            dists.append(d)
        best = F.lit(0)
        best_d = dists[0]
        # Strict comparison keeps the lower index on ties.
        for j in range(1, len(dists)):
            best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
            best_d = F.least(best_d, dists[j])
        return best.cast("int")
