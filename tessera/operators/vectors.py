"""Vector collections: validity checks, nearest-neighbour search, PCA.

Exact search never pairs every query with every record as rows, and uses no
cross join. The query set is broadcast only after its size is checked; each
partition of the collection scores its records against all queries in Arrow
batches with NumPy and keeps only its own best ``k`` per query, so the shuffle
carries at most ``queries * k`` rows per partition and the final ranking is over
those candidates only. Approximate search clusters the collection (MLlib
k-means) and joins queries to the records of their nearest clusters on the
cluster id, an ordinary equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

MAX_BROADCAST_QUERIES = 100_000
_QUERIES_AT_ONCE = 128
# More than the rounding error of a squared distance made from products, as a share of the largest it can be.
_ROUNDING = 1e-12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- validity ------------------------------------------------------------------

def embedding_flags(c, dim: int = 64) -> Column:
    """Struct of is_null, wrong_size, has_nan (NaN or infinity), is_zero and valid."""
    e = _col(c)
    is_null = e.isNull()
    nonnull = F.coalesce(~is_null, F.lit(False))
    wrong = nonnull & (F.size(e) != dim)
    bad = F.exists(e, lambda x: F.isnan(x) | (x == float("inf")) | (x == float("-inf")))
    has_nan = nonnull & F.coalesce(bad, F.lit(False))
    zero = nonnull & (F.size(e) > 0) & F.coalesce(F.forall(e, lambda x: x == 0), F.lit(False))
    valid = ~(is_null | wrong | has_nan | zero)
    return F.struct(is_null.alias("is_null"), wrong.alias("wrong_size"), has_nan.alias("has_nan"),
                    zero.alias("is_zero"), valid.alias("valid"))


def is_valid_embedding(c, dim: int = 64) -> Column:
    """Non-null, ``dim`` long and finite (all-zero vectors still count as valid here)."""
    e = _col(c)
    finite = F.forall(e, lambda x: ~(F.isnan(x) | (x == float("inf")) | (x == float("-inf"))))
    return F.coalesce(e.isNotNull() & (F.size(e) == dim) & finite, F.lit(False))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key (any one of equal rows)."""
    best = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_col).alias("_o"), F.struct(*df.columns).alias("_r"))).alias("_m"))
    return best.select("_m._r.*")


# -- exact search -------------------------------------------------------------------

def fits_broadcast(queries: DataFrame, per_query: int = 1) -> bool:
    """Whether the query table (times ``per_query`` rows each) is small enough to broadcast."""
    return queries.count() * per_query <= MAX_BROADCAST_QUERIES


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def _collect_queries(queries: DataFrame, id_col: str, vec_col: str, extra: Sequence[str]):
    return queries.select(id_col, vec_col, *extra).collect()


def _scores(batch_vecs: np.ndarray, qmat: np.ndarray) -> np.ndarray:
    """Euclidean distances (records x queries), computed in double from differences."""
    out = np.empty((batch_vecs.shape[0], qmat.shape[0]))
    step = max(1, 4096 // max(1, qmat.shape[0]))
    for lo in range(0, batch_vecs.shape[0], step):
        diff = batch_vecs[lo:lo + step, None, :] - qmat[None, :, :]
        out[lo:lo + step] = np.sqrt(np.einsum("rqd,rqd->rq", diff, diff))
    return out


def _as_matrix(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def nearest(records: DataFrame, queries: DataFrame, *, k_col: str | None = "k", k: int | None = None,
            record_id: str = "rec_id", record_vec: str = "embedding", query_id: str = "query_id",
            query_vec: str = "embedding", dim: int = 64, record_filter: str | None = None,
            query_filter: str | None = None, radius_col: str | None = None) -> DataFrame:
    """Nearest records per query by Euclidean distance, exactly.

    Query sets above ``MAX_BROADCAST_QUERIES`` are processed in hash-split
    batches that each fit the bound. Without ``radius_col``: each query's ``k``
    (or its ``k_col``) records of
    smallest distance, ties by record id, ranked from 1. With ``radius_col``:
    every record strictly within the query's radius (queries with a null radius
    match nothing). With ``query_filter``/``record_filter`` a query with a non-null
    filter value only sees records whose filter column equals it exactly.
    """
    spark = records.sparkSession
    n_queries = queries.count()
    if n_queries > MAX_BROADCAST_QUERIES:
        groups = -(-n_queries // MAX_BROADCAST_QUERIES)
        batch = F.pmod(F.xxhash64(F.col(query_id)), F.lit(groups))
        parts = [nearest(records, queries.where(batch == g), k_col=k_col, k=k, record_id=record_id,
                         record_vec=record_vec, query_id=query_id, query_vec=query_vec, dim=dim,
                         record_filter=record_filter, query_filter=query_filter, radius_col=radius_col)
                 for g in range(groups)]
        return reduce(DataFrame.unionByName, parts)
    extra = [c for c in (k_col, query_filter, radius_col) if c]
    qrows = _collect_queries(queries, query_id, query_vec, extra)
    qids = np.array([r[query_id] for r in qrows], dtype=np.int64)
    qmat = np.array([np.asarray(r[query_vec], dtype=np.float64) for r in qrows]).reshape(len(qrows), dim)
    ks = np.array([int(r[k_col]) if k_col else int(k) for r in qrows]) if (k_col or k) else None
    qfilt = [r[query_filter] for r in qrows] if query_filter else None
    radius = np.array([np.nan if r[radius_col] is None else r[radius_col] for r in qrows]) \
        if radius_col else None
    kmax = int(ks.max()) if ks is not None and len(ks) else 0

    cols = [record_id, record_vec] + ([record_filter] if record_filter else [])
    recs = records.select(*cols)
    shared = spark.sparkContext.broadcast((qids, qmat, ks, qfilt, radius))

    def local_best(batches):
        qids, qmat, ks, qfilt, radius = shared.value
        keep = {i: (np.empty(0), np.empty(0, dtype=object)) for i in range(len(qids))}
        found = []
        for pdf in batches:
            if pdf.empty:
                continue
            dist = _scores(_as_matrix(pdf[record_vec], dim), qmat)
            ids = pdf[record_id].to_numpy(dtype=object)
            if qfilt is not None:
                rf = pdf[record_filter].to_numpy(dtype=object)
                for j, f in enumerate(qfilt):
                    if f is not None:
                        dist[rf != f, j] = np.inf
            if radius is not None:
                hit = dist < radius[None, :]
                r_idx, q_idx = np.nonzero(hit)
                if len(r_idx):
                    found.append(pd.DataFrame({query_id: qids[q_idx], record_id: ids[r_idx],
                                               "distance": dist[r_idx, q_idx]}))
                continue
            for j in range(len(qids)):
                d = np.concatenate([keep[j][0], dist[:, j]])
                r = np.concatenate([keep[j][1], ids])
                ok = np.isfinite(d)
                d, r = d[ok], r[ok]
                if len(d) > ks[j]:
                    order = np.lexsort((r.astype(str), d))[: ks[j]]
                    d, r = d[order], r[order]
                keep[j] = (d, r)
        if radius is not None:
            if found:
                yield pd.concat(found, ignore_index=True)
            return
        for j, (d, r) in keep.items():
            if len(d):
                yield pd.DataFrame({query_id: np.full(len(d), qids[j]), record_id: r, "distance": d})

    schema = f"{query_id} long, {record_id} string, distance double"
    cands = recs.mapInPandas(local_best, schema)
    if radius is not None:
        return cands
    kdf = spark.createDataFrame([(int(q), int(kk)) for q, kk in zip(qids, ks)], f"{query_id} long, _k int")
    return top_k_per_group(cands, query_id, [F.col("distance"), F.col(record_id)], kmax, kdf) \
        .select(query_id, "rank", record_id, "distance")


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], kmax: int,
                    ks: DataFrame, broadcast_ks: bool = True) -> DataFrame:
    """Rows ranked 1.. within ``group`` by ``order``, keeping each group's own ``_k`` from ``ks``.

    The literal bound ``kmax`` lets Spark cut each group to its best rows inside
    every task before the shuffle (a partial window group limit), so no task
    ever sorts a whole group; the per-group ``_k`` (at most ``kmax``) is applied
    after that against the small, broadcast ``ks`` table.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(kmax))
    return ranked.join(maybe_broadcast(ks, broadcast_ks), group).where(F.col("rank") <= F.col("_k"))


# -- exact search with many queries ----------------------------------------------------

def nearest_in_grid(records: DataFrame, queries: DataFrame, k: int, *, record_id: str = "rec_id", record_vec: str = "embedding",
                    query_id: str = "query_id", query_vec: str = "embedding", group: str | None = None,
                    block_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` nearest records of every query by Euclidean distance, exactly, for query sets of any size.

    Records and queries are dealt into blocks of about ``block_bytes`` of vectors. Each pair of a
    record block and a query block is a cell of its own, scored slice by slice, which passes on ``k``
    rows a query. So memory depends on the size of a block alone. With ``group``, a column of the
    records, a query gets at most one record of each group, the nearest; all of a group's records
    are in one block. Rows have the query's id, ``rank`` from 1, the record's id, ``distance`` and
    the group. Ties go to the smaller group, then to the smaller record id. Rows without a vector
    are left out.
    """
    records, queries = records.where(F.col(record_vec).isNotNull()), queries.where(F.col(query_vec).isNotNull())
    own = group or record_id
    vectors = [(records.select(F.col(own).alias("_own"), F.col(record_id).alias("_id"), F.col(record_vec).alias("_vec")), F.xxhash64("_own")),
               (queries.select(F.col(query_id).alias("_id"), F.col(query_vec).alias("_vec")), F.xxhash64("_id"))]
    sizes = [df.agg(F.coalesce(F.sum(F.size("_vec").cast("long") * 8), F.lit(0))).first()[0] for df, _ in vectors]
    n_rows, n_cols = (max(1, -(-size // block_bytes)) for size in sizes)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors[0][0].withColumn("_row", F.pmod(vectors[0][1], F.lit(n_rows)).cast("int")).withColumn("_col", every(n_cols))
    right = vectors[1][0].withColumn("_col", F.pmod(vectors[1][1], F.lit(n_cols)).cast("int")).withColumn("_row", every(n_rows))

    def best(recs: pd.DataFrame, qs: pd.DataFrame) -> pd.DataFrame:
        columns = ["_query", "_own", "_record", "distance"]
        if recs.empty or qs.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in columns})
        recs = recs.sort_values(["_own", "_id"], kind="stable")
        owners, ids = (recs[c].to_numpy(dtype=object) for c in ("_own", "_id"))
        starts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
        vecs, wanted = np.stack(recs["_vec"].to_numpy()).astype(np.float64), np.stack(qs["_vec"].to_numpy()).astype(np.float64)
        query_ids, found = qs["_id"].to_numpy(), []
        sizes = np.diff(np.append(starts, len(vecs)))
        # A matrix product finds the few groups that can be among the nearest; those are then compared exactly.
        squares = np.square(vecs).sum(axis=1)
        largest = np.sqrt(squares.max())
        for begin in range(0, len(wanted), _QUERIES_AT_ONCE):
            some = wanted[begin:begin + _QUERIES_AT_ONCE]
            rough = squares - 2 * (some @ vecs.T)
            nearest_own = np.minimum.reduceat(rough, starts, axis=1)
            last = min(k, len(starts)) - 1
            slack = _ROUNDING * (largest + np.sqrt(np.square(some).sum(axis=1))) ** 2
            limit = np.partition(nearest_own, last, axis=1)[:, last] + slack
            for i, query in enumerate(some):
                owned = np.flatnonzero(~(nearest_own[i] > limit[i]))
                rows = np.repeat(starts[owned] - np.cumsum(sizes[owned]) + sizes[owned], sizes[owned]) + np.arange(sizes[owned].sum())
                dist = np.sqrt(np.square(vecs[rows] - query).sum(axis=1))
                edges = np.cumsum(sizes[owned]) - sizes[owned]
                for g in np.argsort(np.minimum.reduceat(dist, edges), kind="stable")[:k]:
                    at = edges[g] + int(np.argmin(dist[edges[g]:edges[g] + sizes[owned[g]]]))
                    found.append((query_ids[begin + i], owners[rows[at]], ids[rows[at]], dist[at]))
        return pd.DataFrame({c: pd.Series(values, dtype=object) for c, values in zip(columns, zip(*found, strict=True), strict=True)})

    kinds = [vectors[1][0].schema["_id"].dataType, *(vectors[0][0].schema[c].dataType for c in ("_own", "_id"))]
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in zip(("_query", "_own", "_record"), kinds, strict=True)) + ", distance double"
    cells = left.groupBy("_row", "_col").cogroup(right.groupBy("_row", "_col")).applyInPandas(best, schema)
    order = Window.partitionBy("_query").orderBy("distance", "_own", "_record")
    ranked = cells.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("_query").alias(query_id), "rank", F.col("_record").alias(record_id), "distance", *([F.col("_own").alias(group)] if group else []))


# -- approximate search (inverted file over k-means cells) --------------------------

def fit_cells(records: DataFrame, vec_col: str = "embedding", cells: int = 16, seed: int = 7,
              max_iter: int = 8):
    """Cluster the collection's vectors into ``cells`` k-means cells (MLlib)."""
    vecs = records.select(array_to_vector(F.col(vec_col)).alias("features"))
    return KMeans(k=cells, seed=seed, maxIter=max_iter, featuresCol="features").fit(vecs)


def approx_nearest(records: DataFrame, queries: DataFrame, model, *, probes: int = 4,
                   k_col: str = "k", record_id: str = "rec_id", record_vec: str = "embedding",
                   query_id: str = "query_id", query_vec: str = "embedding") -> DataFrame:
    """Approximate k nearest: search only the records in each query's ``probes`` nearest cells.

    The query-to-cell table (queries x probes rows) is broadcast when its size
    is within the bound, and shuffle-joined otherwise.
    """
    small = fits_broadcast(queries, probes)
    centers = [np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]
    cell_of = model.transform(records.withColumn("features", array_to_vector(F.col(record_vec)))) \
        .select(record_id, record_vec, F.col("prediction").cast("int").alias("_cell"))
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    qd = F.transform(centre_arr, lambda c, i: F.struct(
        F.aggregate(F.zip_with(c, F.col(query_vec).cast("array<double>"), lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda s, x: s + x).alias("d"), i.alias("cell")))
    q_cells = queries.select(query_id, F.col(k_col).alias("_k"), query_vec,
                             F.explode(F.slice(F.array_sort(qd), 1, probes)).alias("_c")) \
        .select(query_id, "_k", F.col(query_vec).alias("_qv"), F.col("_c.cell").alias("_cell"))
    pairs = cell_of.join(maybe_broadcast(q_cells, small), "_cell")
    dist = F.sqrt(F.aggregate(
        F.zip_with(F.col(record_vec).cast("array<double>"), F.col("_qv").cast("array<double>"),
                   lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    scored = pairs.select(query_id, record_id, dist.alias("distance"))
    ks = queries.select(query_id, F.col(k_col).alias("_k"))
    kmax = int(ks.agg(F.max("_k")).first()[0] or 0)
    return top_k_per_group(scored, query_id, [F.col("distance"), F.col(record_id)], kmax, ks, small) \
        .select(query_id, "rank", record_id, "distance")


# -- principal components ----------------------------------------------------------------

def principal_components(df: DataFrame, vec_col: str, k: int):
    """Top-``k`` principal axes (unit length, largest-magnitude coordinate positive)."""
    vecs = df.select(array_to_vector(F.col(vec_col).cast("array<double>")).alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vecs)
    pc = model.pc.toArray()
    comps = []
    for i in range(pc.shape[1]):
        c = pc[:, i] / np.linalg.norm(pc[:, i])
        if c[np.argmax(np.abs(c))] < 0:
            c = -c
        comps.append(c)
    return comps


def project(c, components) -> Column:
    """Dot products of a vector column with each component (uncentred)."""
    vec = _col(c).cast("array<double>")
    return F.array(*[
        F.aggregate(F.zip_with(vec, F.array(*[F.lit(float(x)) for x in comp]), lambda a, b: a * b),
                    F.lit(0.0), lambda s, x: s + x)
        for comp in components
    ])
