"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

The score is the inner product. Every vector is stored with a summary: the mean and the
deviation of its segments. For two vectors, the product of a segment's means, plus or
minus the product of its deviations, bounds what the segment adds to their score. The
bounds of the whole vector discard most pairs, those of a quarter of it more, those of a
sixteenth more still; only what is left is scored exactly.

Rows are dealt to strips of bounded size. Each anchor visits every strip once: first to find
its positives, then, with their scores as limits, its negatives. A task holds one strip and
a few anchors at a time, and hands on no more than the best candidates of each anchor.

Defined results: rows whose id, label or vector is null, or whose vector is not finite, is
longer or shorter than most, or has components of 2^23 and more take no part. Rows that share an id count
once, by the smallest label and vector. Ties go to the smaller id. An anchor without
positives, or a positive without negatives, gives no rows; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regstats.llm.vectors import is_whole, of_common_length, whole_numbers
from regstats.sources.tables import ensure_checkpoint_dir, scratch_folder

#: Components stay below this, so that scores of vectors of up to 128 components are exact in double precision.
COMPONENT_LIMIT = 1 << 23
#: Most rows of a strip, and anchors compared with it at once.
STRIP_ROWS = 1 << 18
ANCHORS_AT_ONCE = 256
#: Segments of a vector at each level of its summary.
LEVELS = (1, 4, 16)
_NEVER = np.iinfo(np.int64).max


def summaries(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, each vector's segment means and deviations, both scaled by the root of the segment's length.

    So scaled, products of means and of deviations add up to the bounds of the inner product.
    """
    levels = []
    for segments in LEVELS:
        cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
        sizes = np.diff(cuts)
        total = np.add.reduceat(x, cuts[:-1], axis=1)
        square = np.add.reduceat(x * x, cuts[:-1], axis=1)
        mean = total / np.sqrt(sizes)
        levels.append((mean, np.sqrt(np.maximum(square - mean * mean, 0))))
    return levels


class Vectors:
    """Rows of a strip, or anchors: ids, labels, vectors and their summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.ids, self.labels, self.x, self.levels = ids, labels, x, levels

    def part(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.x[rows], [(m[rows], d[rows]) for m, d in self.levels])


class Shortlist:
    """The best candidates of some anchors so far: up to ``k`` between each pair of ``lowest`` and ``highest``."""

    def __init__(self, lowest: np.ndarray, highest: np.ndarray, k: int):
        self.lowest, self.highest, self.k = lowest, highest, k
        self.limit = lowest.copy()  # what a candidate must reach to enter
        self.at = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        at, ids, scores = np.append(self.at, at), np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        bounds = np.searchsorted(at, np.arange(len(self.lowest) + 1))
        keep = np.zeros(len(at), bool)
        for anchor in np.unique(at):
            begin, end = bounds[anchor], bounds[anchor + 1]
            falling = -scores[begin:end]
            firsts = np.searchsorted(falling, -self.highest[anchor], "left")
            lasts = np.minimum(np.searchsorted(falling, -self.lowest[anchor], "right"), firsts + self.k)
            for i, (first, last) in enumerate(zip(firsts, lasts)):
                keep[begin + first : begin + last] = True
                if last - first == self.k:
                    self.limit[anchor, i] = scores[begin + last - 1]
        self.at, self.ids, self.scores = at[keep], ids[keep], scores[keep]


def compare(anchors: Vectors, rows: Vectors, same_label: bool, best: Shortlist) -> None:
    """Adds the rows that may belong to the anchors' best: those of the same label, or of another."""
    lowest, highest = best.limit.min(axis=1), best.highest.max(axis=1)
    fits = (anchors.labels[:, None] == rows.labels) == same_label
    fits &= anchors.ids[:, None] != rows.ids
    # Room for the rounding of sums, which is far smaller.
    room = 1 + 1e-9 * np.linalg.norm(anchors.x, axis=1)[:, None] * np.linalg.norm(rows.x, axis=1).max(initial=0)
    columns = np.arange(len(rows.ids))
    for (mean, deviation), (other_mean, other_deviation) in zip(anchors.levels, rows.levels):
        middle, reach = mean @ other_mean[columns].T, deviation @ other_deviation[columns].T + room
        fits &= (middle + reach >= lowest[:, None]) & (middle - reach <= highest[:, None])
        left = fits.any(axis=0)
        columns, fits = columns[left], fits[:, left]
    at, column = np.nonzero(fits)
    if 4 * len(at) > fits.size:
        scores = (anchors.x @ rows.x[columns].T)[at, column]
    else:
        scores = np.concatenate(
            [np.zeros(0)]
            + [np.einsum("ij,ij->i", anchors.x[at[i : i + 65536]], rows.x[columns[column[i : i + 65536]]]) for i in range(0, len(at), 65536)]
        )
    scores = scores.astype(np.int64)
    enters = (scores >= lowest[at]) & (scores <= highest[at])
    best.add(at[enters], rows.ids[columns[column[enters]]], scores[enters])


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _read(batch: pa.RecordBatch) -> Vectors:
    x = _matrix(batch["x"], "<i4").astype(float)
    flat, levels = _matrix(batch["summary"], "<f8"), []
    for segments in LEVELS:
        n = min(segments, x.shape[1])
        levels.append((flat[:, :n], flat[:, n : 2 * n]))
        flat = flat[:, 2 * n :]
    return Vectors(batch["id"].to_numpy(), batch["label"].to_numpy(), x, levels)


def _joined(parts: list[Vectors]) -> Vectors:
    levels = [tuple(np.concatenate(side) for side in zip(*level)) for level in zip(*(p.levels for p in parts))]
    return Vectors(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("ids", "labels", "x")), levels)


def _store(rows: DataFrame, path: str) -> None:
    """Writes ``id``, ``label``, the vector as 32-bit numbers and its summary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
                flat = np.concatenate([side for level in summaries(x.astype(float)) for side in level], axis=1)
                packed = [[row.tobytes() for row in m] for m in (x.astype("<i4"), flat.astype("<f8"))]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *(pa.array(p, pa.binary()) for p in packed)], ["id", "label", "x", "summary"])

    rows.select("id", "label", "v").mapInArrow(run, "id long, label long, x binary, summary binary").write.parquet(path)


def _best(stored: DataFrame, anchors: DataFrame, strips: int, same_label: bool, k: int) -> DataFrame:
    """``anchor``, ``id`` and ``score`` of the best ``k`` rows in each strip between each of an anchor's limits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], None
        for batch in batches:
            asked = batch["lowest"].is_valid().to_numpy(zero_copy_only=False)
            begins = int(asked.argmax()) if asked.any() else len(asked)  # a strip's rows come before the anchors
            if begins:
                parts.append(_read(batch.slice(0, begins)))
            if begins == len(asked) or not parts:
                continue
            held = held or _joined(parts)
            for begin in range(begins, len(asked), ANCHORS_AT_ONCE):
                some = batch.slice(begin, ANCHORS_AT_ONCE)
                limits = [np.array(some[name].to_pylist(), np.int64) for name in ("lowest", "highest")]
                best, anchors = Shortlist(*limits, k), _read(some)
                at, step = 0, 512  # few rows first: they set limits for the rest
                while at < len(held.ids):
                    compare(anchors, held.part(slice(at, at + step)), same_label, best)
                    at, step = at + step, 8192
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors.ids[best.at], best.ids, best.scores)], ["anchor", "id", "score"])

    strip = F.pmod(F.hash("id"), F.lit(strips))
    none = F.lit(None).cast("array<long>")
    held = stored.select(strip.alias("strip"), "id", "label", "x", "summary", none.alias("lowest"), none.alias("highest"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"), "id", "label", "x", "summary", "lowest", "highest")
    met = held.unionByName(visits).repartitionById(strips, "strip").sortWithinPartitions(F.col("lowest").isNotNull())
    return met.drop("strip").mapInArrow(run, "anchor long, id long, score long")


def mine(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, best negatives first.

    ``is_anchor`` is a condition on ``id``. Vectors are multiplied by ``scale`` and rounded
    down. A negative scores at least ``least_percent`` of its positive's score, and no more than it.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_whole(F.col("v")))
    rows = rows.withColumn("v", whole_numbers(F.col("v"), scale, COMPONENT_LIMIT)).where("size(v) > 0")
    rows, _width = of_common_length(rows, "v")
    path = scratch_folder(spark, "vectors")
    _store(rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*"), path)
    stored = spark.read.parquet(path)
    n = stored.count()
    strips = max(1, -(-n // STRIP_ROWS), min(2 * spark.sparkContext.defaultParallelism, n // 2048))

    anchors = stored.where(is_anchor)
    first = W.partitionBy("anchor").orderBy(F.desc("score"), "id")
    any_score = [F.array(F.lit(limit)).alias(name) for name, limit in (("lowest", -int(_NEVER)), ("highest", int(_NEVER)))]
    found = _best(stored, anchors.select("*", *any_score), strips, True, positives)
    found = found.withColumn("r", F.row_number().over(first)).where(F.col("r") <= positives)
    pairs = found.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "r").checkpoint()

    # Whole-number form of least_percent * positive <= 100 * negative; both arrays are filled up with limits that nothing meets.
    least = -F.floor(-F.col("positive_score") * least_percent / 100)

    def limits(value: Column, filler: int) -> Column:
        held = F.sort_array(F.collect_list(F.struct("r", value.alias("limit"))))
        return F.slice(F.concat(F.transform(held, lambda p: p["limit"]), F.array_repeat(F.lit(filler), positives)), 1, positives)

    ranges = pairs.groupBy(F.col("anchor").alias("id")).agg(
        limits(least, int(_NEVER)).alias("lowest"), limits(F.col("positive_score"), -int(_NEVER)).alias("highest")
    )
    near = _best(stored, anchors.join(ranges, "id"), strips, False, negatives)
    near = near.select("anchor", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    fits = (F.col("negative_score") * 100 >= F.col("positive_score") * least_percent) & (F.col("negative_score") <= F.col("positive_score"))
    rank = F.row_number().over(W.partitionBy("anchor", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = pairs.join(near, "anchor").where(fits).withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
