"""Nearest vectors by inner product, with an inverted file and an adaptive dimension scan.

Vectors get one more component that makes all of them equally long, so the largest inner
product is the smallest distance. They are rotated at random and dealt to the lists of
their nearest centres. A query reads the lists of its ``probes`` nearest centres. Within
a list, distances grow by blocks of columns: after each block, a candidate whose partial
distance already makes it unlikely to beat the query's k-th best so far is abandoned. The
rest get their exact inner product, in double precision, on the original vectors.

The centres are fitted on at most ``sample`` vectors; every vector is indexed. There are more
lists the more vectors there are, as far as the sample can place them. How many a query
reads is measured on the sample: as many as hold ``NEIGHBOURS_FOUND`` of the true
neighbours there. So clustered vectors need few lists, and vectors without any order most.
Equal vectors are indexed once, with as many of their smallest ids as a result can hold, so
copies can neither fill a list nor push each other out. Long lists are split into parts
of about ``PART`` vectors, which are searched side by side. A task holds one part at a
time, and queries pass by in batches, so many queries need no more memory than few.

Defined results: vectors that are null, zero, or hold null or non-finite components take
no part, nor do vectors of another length than most; ties go to the smaller id; rows with
equal ids and vectors count once; with fewer candidates than ``k`` a query gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PART = 16_384
#: Lists for few vectors, and sampled vectors for each list at least.
FEWEST_LISTS, SAMPLED_PER_LIST = 64, 16
NEIGHBOURS_FOUND = 0.97
_COLUMNS = 16
#: Larger values abandon fewer candidates; a bound on a wrong abandonment falls as exp(-x^2).
_CAUTION = 2.1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id`` and ``v`` (double components) of the vectors that take part, and their length."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite & F.exists("v", lambda x: x != 0))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = common["n"] if common else 0
    return rows.where(F.size("v") == n), n


def _centres(x: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of vectors (k-means from evenly spaced rows)."""
    centres = x[np.linspace(0, len(x) - 1, lists).astype(int)].copy()
    for _ in range(rounds):
        near = np.argmax(x @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        size = np.bincount(near, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


class Index:
    """What tasks need to place vectors and queries: longest norm, rotation and centres."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int):
        self.longest = longest
        rng = np.random.default_rng(7)
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0].astype(np.float32)
        placed = self.rotated(sample)
        self.centres = _centres(placed[rng.permutation(len(placed))], min(lists, len(placed)))
        self.half = (self.centres**2).sum(axis=1) / 2
        #: Share of the sample in each list.
        self.shares = np.bincount(self.nearest_lists(placed, 1)[:, 0], minlength=len(self.centres)) / len(placed)

    def enough_lists(self, sample: np.ndarray, k: int, asked: int = 200) -> int:
        """How many of its nearest lists a query must read to meet most of its ``k`` true neighbours."""
        queries = sample[np.linspace(0, len(sample) - 1, min(asked, len(sample))).astype(int)]
        k = min(k, len(sample))
        near = np.argpartition(-(queries @ sample.T), k - 1, axis=1)[:, :k]
        home = self.nearest_lists(self.rotated(sample), 1)[:, 0]
        order = np.argsort(self.half - self.rotated(queries, query=True) @ self.centres.T, axis=1)
        turn = np.argsort(order, axis=1)[np.arange(len(queries))[:, None], home[near]]
        return 1 + int(np.quantile(turn, NEIGHBOURS_FOUND, method="higher"))

    def rotated(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors lengthened to one norm (queries: scaled to it) and rotated."""
        square = (x**2).sum(axis=1)
        if query:
            x, last = x * (self.longest / np.sqrt(square))[:, None], np.zeros(len(x))
        else:
            last = np.sqrt(np.maximum(self.longest**2 - square, 0))
        return np.column_stack([x, last]).astype(np.float32) @ self.rotation

    def nearest_lists(self, placed: np.ndarray, n: int) -> np.ndarray:
        close = placed @ self.centres.T - self.half
        n = min(n, close.shape[1])
        return np.argpartition(-close, n - 1, axis=1)[:, :n]


def scan(query: np.ndarray, placed: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``placed`` that may be among the ``k`` nearest to ``query`` (both rotated)."""
    left = np.arange(len(placed))
    if len(placed) <= 2 * k:
        return left
    first = ((placed[: 2 * k] - query) ** 2).sum(axis=1)
    limit = np.partition(first, k - 1)[k - 1]
    width = len(query)
    partial = np.zeros(len(placed), np.float32)
    for begin in range(0, width, _COLUMNS):
        end = min(begin + _COLUMNS, width)
        partial = partial + ((placed[left, begin:end] - query[begin:end]) ** 2).sum(axis=1)
        if end < width:  # is the whole distance, estimated from these columns, beyond the limit?
            likely = partial * (width / end) <= limit * (1 + _CAUTION / np.sqrt(end)) ** 2
        else:
            if len(left) > k:
                limit = min(limit, np.partition(partial, k - 1)[k - 1])
            likely = partial <= limit * (1 + 1e-4) + 1e-6
        left, partial = left[likely], partial[likely]
    return left


def _by_part(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """A part's vectors with each batch of its queries, from rows sorted by part, vectors first."""
    part, held = None, []
    for batch in batches:
        for now, rows in batch.groupby("part", sort=True):
            if now != part:
                part, held = now, []
            is_query = rows["q"].notna()
            if not is_query.all():
                held.append(rows[~is_query])
            if is_query.any() and held:
                held = [pd.concat(held)] if len(held) > 1 else held
                yield held[0], rows[is_query]


def nearest(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, sample: int = 20_000
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` nearest other vectors."""
    rows, width = usable(vectors, id_col, vector_col)
    asked = usable(queries, id_col, vector_col)[0].where(F.size("v") == width).dropDuplicates(["id"])
    out = "query_id long, rank int, id long, score double"
    # Of equal vectors, the k + 1 smallest ids can appear in a result (one may be the query itself).
    copy = F.row_number().over(W.partitionBy("v").orderBy("id"))
    distinct = rows.dropDuplicates(["id", "v"]).withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("v").agg(F.collect_list("id").alias("ids"))
    about = distinct.agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).first()
    if not about["n"]:
        return vectors.sparkSession.createDataFrame([], out)
    share = min(1.0, sample / about["n"])
    drawn = distinct.where(F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < share * 1_000_000).select("v").limit(sample).toPandas()
    if drawn.empty:
        drawn = distinct.select("v").limit(sample).toPandas()
    drawn = np.stack(drawn["v"].to_numpy())
    lists = max(FEWEST_LISTS, min(about["n"] // PART, len(drawn) // SAMPLED_PER_LIST))
    index = Index(drawn, float(np.sqrt(about["square"])), lists)
    probes = index.enough_lists(drawn, k + 1)
    # Parts are numbered list by list.
    parts = np.maximum(1, np.ceil(index.shares * about["n"] / PART)).astype(np.int64)
    first = np.cumsum(parts) - parts

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                near = index.nearest_lists(index.rotated(np.stack(b["v"].to_numpy())), 1)[:, 0]
                yield b.assign(part=first[near] + np.array([ids[0] for ids in b["ids"]]) % parts[near])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 64):
                some = b.iloc[at : at + 64]
                near = index.nearest_lists(index.rotated(np.stack(some["v"].to_numpy()), query=True), probes)
                counts = parts[near].sum(axis=1)
                flat = near.ravel()
                begins = np.cumsum(parts[flat]) - parts[flat]
                each = np.repeat(first[flat] - begins, parts[flat]) + np.arange(parts[flat].sum())
                yield some.loc[some.index.repeat(counts)].assign(part=each)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, x, placed, ids = None, None, None, None
        for held, asking in _by_part(batches):
            if held is not last:
                x, last, ids = np.stack(held["v"].to_numpy()), held, held["ids"].to_numpy()
                placed = index.rotated(x)
            found, own = [], np.stack(asking["v"].to_numpy())
            for query_id, query, turned in zip(asking["q"], own, index.rotated(own, query=True)):
                near = scan(turned, placed, k + 1)
                score = (x[near] * query).sum(axis=1)
                for i in np.argsort(-score, kind="stable")[: 2 * (k + 1)]:
                    found += [(int(query_id), int(j), score[i]) for j in ids[near[i]]]
            yield pd.DataFrame(found, columns=["q", "id", "score"])

    data = distinct.mapInPandas(place, "v array<double>, ids array<long>, part long")
    # Queries with equal vectors are searched once.
    heads = asked.groupBy("v").agg(F.min("id").alias("q"))
    visits = heads.mapInPandas(ask, "v array<double>, q long, part long")
    tasks = min(int(parts.sum()), 8 * vectors.sparkSession.sparkContext.defaultParallelism + int(parts.sum()) // 8)
    met = data.withColumn("q", F.lit(None).cast("long")).unionByName(visits, True)
    met = met.repartitionById(tasks, F.col("part").cast("int")).sortWithinPartitions("part", F.col("q").isNotNull())
    found = met.mapInPandas(search, "q long, id long, score double")
    best = W.partitionBy("q").orderBy(F.desc("score"), "id")
    found = found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1)
    each = asked.join(heads, "v").select(F.col("id").alias("query_id"), "q")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    joined = each.join(found, "q").where("id != query_id").withColumn("rank", rank)
    return joined.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
