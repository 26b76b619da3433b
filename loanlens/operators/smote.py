"""SMOTE oversampling with nearest neighbours (Chawla et al., 2002).

The exact k-nearest-neighbour search among minority rows avoids comparing
every pair:

* Identical feature vectors are collapsed first. Only the k + 1 smallest
  loan_ids of each vector take part in the search (a group-limited window,
  so a vector shared by a third of the rows is cut down map-side); every
  other copy's neighbours are the k smallest copies of its own vector, at
  distance 0.
* The remaining rows are assigned to the nearest of M pivots (rows with the
  smallest hash, M growing with the data). A cell's radius and the
  distances to the pivots give each query a proven upper bound on its k-th
  neighbour distance and a lower bound on its distance to any row in each
  other cell, so a query only visits cells that can hold a neighbour.
* Large cells are split into hash blocks of bounded size; each (cell, block,
  query block) group is one pandas task. A matrix product tells which
  candidates can be among a query's k best; only their distances are computed
  exactly. A group-limited window merges the partial lists.

In many dimensions the bounds exclude few cells. Given a ``recall`` below 1, a
query visits only its nearest cells. How many is measured: a bounded sample of
queries is compared with every row, and the cells in which their true
neighbours lie tell how far the others have to look.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.joins import small_side
from loanlens.functions.ordering import attach_row, row_positions
from loanlens.operators.sampling import uniform
from loanlens.session import cut_lineage

K_NEIGHBOURS = 5
# Rows per candidate block and per query block in one pandas task.
BLOCK_ROWS = 20_000
# Copies of rows that a task hands on at once, each with its features.
COPIED_ROWS = 20_000
# Upper limit on pivots; the pivot-to-pivot matrix (MAX_PIVOTS^2 doubles) is held per task.
MAX_PIVOTS = 2048
# Rows per cell if the search may be approximate, and the queries whose true neighbours are looked up to set its reach.
CELL_ROWS, SAMPLED_QUERIES = 256, 500
# Relative slack on the pruning bounds, so rounding never drops a true neighbour.
_SLACK = 1e-9


def _close_pairs(q: np.ndarray, c: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate among which are each query's k nearest candidates, except its ``own`` one.

    A matrix product gives distances that are right but for rounding. Of k groups
    of candidates the nearest ones are all within the k-th smallest of the groups' minima.
    """
    q_norm, c_norm = (q ** 2).sum(1), (c ** 2).sum(1)
    near = q @ (-2 * c.T)
    near += c_norm
    rows = np.flatnonzero(own >= 0)
    near[rows, own[rows]] = np.inf
    minima = np.minimum.reduceat(near, np.arange(0, len(c), max(1, min(64, len(c) // (4 * k)))), axis=1)
    bound = np.partition(minima, k - 1, axis=1)[:, k - 1] if minima.shape[1] > k else np.full(len(q), np.inf)
    bound += _SLACK * (1 + q_norm + c_norm.max())
    r, j = np.nonzero(near <= bound[:, None])
    other = own[r] != j
    return r[other], j[other]


def _block_pair_knn(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "cand_id": [], "dist": []})
        candidates = candidates.sort_values("loan_id")
        q = np.stack(queries["features"].to_numpy()).astype(float)
        c = np.stack(candidates["features"].to_numpy()).astype(float)
        qid = queries["loan_id"].to_numpy()
        cid = candidates["loan_id"].to_numpy()
        at = np.minimum(np.searchsorted(cid, qid), len(cid) - 1)
        own = np.where(cid[at] == qid, at, -1)
        found = []
        chunk = max(1, 4_000_000 // len(c))
        for start in range(0, len(q), chunk):
            r, j = _close_pairs(q[start:start + chunk], c, own[start:start + chunk], k)
            r += start
            # exact squared differences, so equal distances compare equal
            d2 = np.concatenate([((q[r[s:s + 100_000]] - c[j[s:s + 100_000]]) ** 2).sum(1) for s in range(0, max(1, len(r)), 100_000)])
            # ties go to the smaller loan_id, the order of the candidates
            order = np.lexsort((j, d2, r))
            r, j, d2 = r[order], j[order], d2[order]
            best = np.arange(len(r)) - np.searchsorted(r, r) < k
            found.append(pd.DataFrame({"query_id": qid[r[best]], "cand_id": cid[j[best]], "dist": np.sqrt(d2[best])}))
        return pd.concat(found)
    return run


def _pivot_distances(x: np.ndarray, piv: np.ndarray) -> np.ndarray:
    out = np.empty((len(x), len(piv)))
    step = max(1, 2_000_000 // max(1, piv.size))
    for s in range(0, len(x), step):
        out[s:s + step] = np.sqrt(((x[s:s + step, None, :] - piv[None, :, :]) ** 2).sum(2))
    return out


def _features(batch: pd.DataFrame, dims: int) -> np.ndarray:
    if batch.empty:
        return np.empty((0, dims))
    return np.stack(batch["features"].to_numpy()).astype(float)


def _assign_cells(piv: np.ndarray):
    """Each row's nearest pivot (lowest index on ties) and its distance to it."""
    def run(batches):
        for b in batches:
            d = _pivot_distances(_features(b, piv.shape[1]), piv)
            cell = d.argmin(1) if len(b) else np.empty(0, dtype=int)
            yield pd.DataFrame({"loan_id": b["loan_id"], "features": b["features"],
                                "cell": cell.astype("int32"), "d_own": d[np.arange(len(b)), cell]})
    return run


def _near_cells(d: np.ndarray, n_cell: np.ndarray, reach: int, k: int) -> np.ndarray:
    """Which cells each row visits: the ``reach`` nearest, and more while those hold too few rows."""
    order = np.argsort(d, axis=1, kind="stable")
    before = np.cumsum(n_cell[order], axis=1) - n_cell[order]
    near = np.zeros(d.shape, bool)
    np.put_along_axis(near, order, (np.arange(d.shape[1]) < reach) | (before <= k), axis=1)
    return near


def _best_of_batch(sample: np.ndarray, sample_ids: np.ndarray, k: int):
    """The k rows of each batch that are nearest to each sampled query, with their cells."""
    def run(batches):
        for b in batches:
            d = _pivot_distances(_features(b, sample.shape[1]), sample).T
            d[sample_ids[:, None] == b["loan_id"].to_numpy()[None, :]] = np.inf
            best = np.argsort(d, axis=1, kind="stable")[:, :k]
            q = np.repeat(np.arange(len(sample)), best.shape[1])
            found = pd.DataFrame({"query": q, "dist": d[q, best.ravel()], "cell": b["cell"].to_numpy()[best.ravel()]})
            yield found[np.isfinite(found["dist"])]
    return run


def _measured_reach(assigned: DataFrame, piv: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest cells a query has to visit so that this share of the true neighbours is found."""
    chosen = assigned.orderBy(F.xxhash64(F.lit("knn-sample"), "loan_id"), "loan_id").limit(SAMPLED_QUERIES).collect()
    sample = np.array([list(r["features"]) for r in chosen], dtype=float)
    near = assigned.mapInPandas(_best_of_batch(sample, np.array([r["loan_id"] for r in chosen]), k), "query int, dist double, cell int")
    w = Window.partitionBy("query").orderBy("dist", "cell")
    true = near.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).select("query", "cell").toPandas()
    if true.empty:
        return 1
    place = np.argsort(np.argsort(_pivot_distances(sample, piv), axis=1, kind="stable"), axis=1)
    return int(np.quantile(place[true["query"], true["cell"]], recall, method="higher")) + 1


def _target_cells(piv: np.ndarray, piv_ids: np.ndarray, n_cell: np.ndarray, radius: np.ndarray, k: int,
                  reach: int | None = None):
    """For each query row, one copy per cell that may hold one of its k nearest rows,
    or per cell within ``reach``.

    Upper bound on the k-th neighbour distance: the k-th nearest pivot other
    than the row itself (pivots are rows), or the own-cell diameter bound
    d_own + R_own when the own cell holds k others. Lower bound for a row y
    in cell c: max(d(x, p_c) - R_c, distance from x to the bisector of its
    own pivot and p_c), since y is no farther from p_c than from x's pivot.
    """
    pp = _pivot_distances(piv, piv)
    alive = n_cell > 0

    def run(batches):
        for b in batches:
            x = _features(b, piv.shape[1])
            ids = b["loan_id"].to_numpy()
            vecs = b["features"].to_numpy()
            own = b["cell"].to_numpy().astype(int)
            step = max(1, 1_000_000 // max(1, len(piv)))
            for s in range(0, len(x), step):
                d = _pivot_distances(x[s:s + step], piv)
                rows = np.arange(len(d))
                o = own[s:s + step]
                d_own = d[rows, o]
                others = np.where(piv_ids[None, :] == ids[s:s + step, None], np.inf, d)
                ub = np.full(len(d), np.inf)
                if len(piv) >= k:
                    ub = np.partition(others, k - 1, axis=1)[:, k - 1]
                full = n_cell[o] >= k + 1
                ub = np.where(full, np.minimum(ub, d_own + radius[o]), ub)
                gap = pp[o]
                with np.errstate(divide="ignore", invalid="ignore"):
                    plane = np.where(gap > 0, (d ** 2 - d_own[:, None] ** 2) / (2 * gap), 0.0)
                lb = np.maximum(d - radius[None, :], plane)
                tol = ub * (1 + _SLACK) + _SLACK
                need = (lb <= tol[:, None]) if reach is None else _near_cells(d, n_cell, reach, k)
                need &= alive[None, :]
                need[rows, o] = True
                r, c = np.nonzero(need)
                # A row may visit many cells: its copies are passed on in portions.
                for t in range(0, len(r), COPIED_ROWS):
                    rows = s + r[t:t + COPIED_ROWS]
                    yield pd.DataFrame({"loan_id": ids[rows], "features": vecs[rows], "cell": c[t:t + COPIED_ROWS].astype("int32")})
    return run


def _lookup(values: np.ndarray, index: str):
    """values[index] as a column, for a short per-cell table."""
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col(index) + 1)


def nearest_neighbours(minority: DataFrame, k: int = K_NEIGHBOURS, block_rows: int = BLOCK_ROWS,
                       recall: float | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(query_id, cand_id, dist, rank): each minority row's k nearest other
    minority rows by Euclidean distance, ties by smaller loan_id.

    With a ``recall``, about that share of them is found, measured on a sample,
    and the rest are the nearest of the rows looked at.
    """
    from loanlens.session import ship_package

    spark = minority.sparkSession
    ship_package(spark)
    rows = minority.select("loan_id", "features")

    # Copies beyond the k + 1 smallest ids of a vector never win a tie.
    copy_w = Window.partitionBy("features").orderBy("loan_id")
    search = cut_lineage(rows.withColumn("__copy", F.row_number().over(copy_w)).where(F.col("__copy") <= k + 1))
    crowded = search.groupBy("features").agg(
        F.max("__copy").alias("__n"), F.max("loan_id").alias("__last"),
        F.array_sort(F.collect_list(F.struct("__copy", "loan_id"))).alias("__ids"),
    ).where(F.col("__n") == k + 1)
    extra = rows.join(small_side(crowded), "features").where(F.col("loan_id") > F.col("__last"))
    extra = extra.select(F.col("loan_id").alias("query_id"), F.posexplode(F.slice("__ids", 1, k)).alias("__p", "__e"))
    extra = extra.select("query_id", F.col("__e.loan_id").alias("cand_id"), F.lit(0.0).alias("dist"),
                         (F.col("__p") + 1).alias("rank"))

    n = search.count()
    if n == 0:
        return extra
    m = max(1, min(MAX_PIVOTS, math.ceil(n / (block_rows if recall is None else min(block_rows, cell_rows)))))
    # Pivots: the m search rows with the smallest hash, a bounded top-m.
    pivots = search.orderBy(F.xxhash64(F.lit("knn-pivot"), "loan_id"), "loan_id").limit(m).collect()
    piv = np.array([list(r["features"]) for r in pivots], dtype=float)
    piv_ids = np.array([r["loan_id"] for r in pivots])
    assigned = cut_lineage(search.select("loan_id", "features").mapInPandas(
        _assign_cells(piv), "loan_id long, features array<double>, cell int, d_own double"))
    stats = assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("d_own").alias("r")).collect()
    n_cell, radius = np.zeros(len(piv), dtype=int), np.zeros(len(piv))
    for s in stats:
        n_cell[s["cell"]], radius[s["cell"]] = s["n"], s["r"]

    reach = None if recall is None else _measured_reach(assigned, piv, k, recall)
    targets = cut_lineage(assigned.select("loan_id", "features", "cell").mapInPandas(
        _target_cells(piv, piv_ids, n_cell, radius, k, reach), "loan_id long, features array<double>, cell int"))
    visits = np.zeros(len(piv), dtype=int)
    for s in targets.groupBy("cell").count().collect():
        visits[s["cell"]] = s["count"]
    n_sub = np.maximum(1, -(-n_cell // block_rows))
    n_qry = np.maximum(1, -(-visits // block_rows))

    queries = targets.select(
        "loan_id", "features", "cell",
        F.explode(F.sequence(F.lit(0), _lookup(n_sub, "cell") - 1)).alias("sub"),
        F.pmod(F.xxhash64(F.lit("knn-query"), "loan_id"), _lookup(n_qry, "cell")).cast("int").alias("qs"),
    )
    candidates = assigned.select(
        F.col("loan_id").alias("loan_id"), F.col("features").alias("features"), F.col("cell").alias("cell"),
        F.pmod(F.xxhash64(F.lit("knn-cand"), "loan_id"), _lookup(n_sub, "cell")).cast("int").alias("sub"),
        F.explode(F.sequence(F.lit(0), _lookup(n_qry, "cell") - 1)).alias("qs"),
    )
    keys = ["cell", "sub", "qs"]
    partial = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        _block_pair_knn(k), "query_id long, cand_id long, dist double"
    )
    w = Window.partitionBy("query_id").orderBy("dist", "cand_id")
    found = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return found.unionByName(extra)


def smote(rows: DataFrame, seed: int = 42, k: int = K_NEIGHBOURS, block_rows: int = BLOCK_ROWS,
          recall: float | None = None) -> DataFrame:
    """All input rows (synthetic false) plus n_neg - n_pos synthetic defaults.

    ``rows`` holds loan_id, label (0/1) and features (array<double>); rows
    without a label are returned but play no part in the sampling. Each
    synthetic row is x + u (y - x) for a default x drawn with replacement,
    y one of x's k nearest default neighbours and u uniform in [0, 1], all
    drawn from seeded hashes of the synthetic row number. With a ``recall``
    the neighbours are searched for approximately.
    """
    spark = rows.sparkSession
    minority = cut_lineage(rows.where(F.col("label") == 1).select("loan_id", "features"))
    counts = rows.agg(F.count_if(F.col("label") == 1).alias("__P"), F.count_if(F.col("label") == 0).alias("__Nn"))
    c = counts.first()
    n_new = max(int(c["__Nn"]) - int(c["__P"]), 0)
    base = rows.select("loan_id", F.lit(False).alias("synthetic"), F.col("label").cast("int"), "features")
    if n_new == 0 or c["__P"] < 2:
        return base
    knn = nearest_neighbours(minority, k, block_rows, recall)
    lists = knn.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "cand_id"))).alias("__nbrs")
    )
    positioned = row_positions(minority.select("loan_id"), "loan_id")
    draws = attach_row(spark.range(n_new), counts).select(
        "id",
        F.floor(uniform(seed, "smote-base", F.col("id")) * F.col("__P")).cast("bigint").alias("position"),
        uniform(seed, "smote-neighbour", F.col("id")).alias("__un"),
        uniform(seed, "smote-gap", F.col("id")).alias("__u"),
    )
    x = draws.join(positioned, "position")
    x = x.join(lists, x["loan_id"] == lists["query_id"])
    pick = F.element_at("__nbrs", (F.floor(F.col("__un") * F.size("__nbrs")) + 1).cast("int"))["cand_id"]
    x = x.select("id", F.col("loan_id").alias("x_id"), pick.alias("y_id"), "__u")
    fx = minority.select(F.col("loan_id").alias("fx_id"), F.col("features").alias("fx")).alias("fx")
    fy = minority.select(F.col("loan_id").alias("fy_id"), F.col("features").alias("fy")).alias("fy")
    x = x.join(fx, F.col("x_id") == F.col("fx.fx_id")).join(fy, F.col("y_id") == F.col("fy.fy_id"))
    synth = x.select(
        F.lit(None).cast("bigint").alias("loan_id"), F.lit(True).alias("synthetic"), F.lit(1).alias("label"),
        F.zip_with("fx", "fy", lambda a, b: a + F.col("__u") * (b - a)).alias("features"),
    )
    return base.unionByName(synth)
