"""Vectors compressed to the numbers of their parts' nearest codebook entries.

Each vector is cut into parts, and each part position has a codebook that is fitted in
rounds: assign every part to its nearest entry, then move each entry to the mean of its
parts. All arithmetic is on whole numbers, so results do not depend on how rows are spread.

Most parts keep their entry from round to round, and bounds show it without a search. A
part carries its distance to its own entry and to the closest other one, each stamped with the
round in which it was measured. The codebooks of all rounds are kept, so a bound is
moved by how far an entry really is from where it stood in that round. That is never more
than the sum of its steps since. Only where the two bounds meet are all entries measured anew.

Defined results: rows whose vector is null, not finite, longer or shorter than most, or has
components of 2^17 and more take no part; a length that the parts don't divide is filled
up with zeros; repeated rows each count; with fewer rows than entries, there are as many
entries as rows; an empty table gives no rows and empty codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.llm.vectors import is_whole, of_common_length, whole_numbers
from regstats.sources.tables import ensure_checkpoint_dir

#: Scaled components stay below this, so that squared distances fit into 64 bits.
COMPONENT_LIMIT = 1 << 29

#: What a part carries: its entry, both bounds and the rounds in which they were measured.
STATE = np.dtype([("entry", "u1"), ("own", "<f8"), ("own_round", "u1"), ("other", "<f8"), ("other_round", "u1")])


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to codebook entries."""
    return ((x - entries) ** 2).sum(axis=-1)


class Assigner:
    """Assigns the parts of one position to their nearest entries, given the codebooks of all rounds so far."""

    def __init__(self, history: np.ndarray):
        self.now, self.round = history[-1], len(history) - 1
        #: How far each entry is from where it stood in each round, and the farthest of all others.
        self.moved = np.sqrt(squared(history.astype(float), self.now.astype(float)))
        others = np.broadcast_to(self.moved[:, None, :], (*self.moved.shape, self.moved.shape[1])).copy()
        others[:, np.arange(len(self.now)), np.arange(len(self.now))] = 0
        self.others_moved = others.max(axis=2)

    def _near(self, state: np.ndarray) -> np.ndarray:
        """Parts whose own entry may not be strictly the nearest."""
        own = state["own"] + self.moved[state["own_round"], state["entry"]]
        other = state["other"] - self.others_moved[state["other_round"], state["entry"]]
        return ~(own * (1 + 1e-9) + 1e-6 < other)

    def assign(self, x: np.ndarray, state: np.ndarray) -> int:
        """Brings ``state`` up to this round; returns how many parts were measured against all entries."""
        unsure = np.arange(len(x))
        if self.round:
            unsure = unsure[self._near(state)]
            some = state[unsure]
            some["own"] = np.sqrt(squared(x[unsure], self.now[some["entry"]]))
            some["own_round"] = self.round
            state[unsure] = some
            unsure = unsure[self._near(some)]
        distance = squared(x[unsure, None, :], self.now)
        entry = distance.argmin(axis=1)  # the first of equals
        rows = np.arange(len(unsure))
        some = state[unsure]
        some["entry"], some["own"] = entry, np.sqrt(distance[rows, entry])
        distance[rows, entry] = np.iinfo(np.int64).max
        some["other"] = np.sqrt(distance.min(axis=1, initial=np.iinfo(np.int64).max))
        some["own_round"] = some["other_round"] = self.round
        state[unsure] = some
        return len(unsure)


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["_x"].to_pylist()), "<i4").reshape(batch.num_rows, parts, -1).astype(np.int64)


def _assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """``rows`` with the state of their parts brought up to the last codebooks of ``history`` (position, round, entry, component)."""
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigners = [Assigner(h) for h in history]
        for batch in batches:
            if batch.num_rows:
                x = _parts(batch, len(history))
                state = np.zeros(x.shape[:2], STATE)
                if len(history[0]) > 1:
                    state = np.frombuffer(b"".join(batch["_state"].to_pylist()), STATE).reshape(x.shape[:2]).copy()
                for position, assigner in enumerate(assigners):
                    column = state[:, position].copy()
                    assigner.assign(x[:, position], column)
                    state[:, position] = column
                columns = dict(zip(names, batch.columns)) | {"_state": pa.array([s.tobytes() for s in state], pa.binary())}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return rows.mapInArrow(run, rows.schema)


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused entries stay.

    Every task adds up its own parts; what reaches the driver is one number for each component of the codebooks.
    """
    shape = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*shape[:2], shape[2] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _parts(batch, shape[0])
                entry = np.frombuffer(b"".join(batch["_state"].to_pylist()), STATE).reshape(x.shape[:2])["entry"]
                for position in range(shape[0]):
                    np.add.at(sums[position, :, :-1], entry[:, position], x[:, position])
                    sums[position, :, -1] += np.bincount(entry[:, position], minlength=shape[1])
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    totals = rows.select("_x", "_state").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((*shape[:2], shape[2] + 1), np.int64)
    for slot, total in totals:
        sums.flat[slot] = total
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``codes`` (one byte for each part) and ``error`` in place of the vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Codebooks start as the parts of
    the ``entries`` vectors with the smallest ids. They have the shape (part, entry, component).
    Existing columns of the new names are replaced.
    """
    if entries > 256 or rounds > 255:
        raise ValueError("entries must fit into a byte, and so must rounds")
    ensure_checkpoint_dir(vectors.sparkSession)
    names = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    kept = [F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(names)]
    rows = vectors.where(is_whole(F.col(vector_col))).select(*kept, whole_numbers(F.col(vector_col), scale, COMPONENT_LIMIT).alias("_v"))
    rows, length = of_common_length(rows.where("size(_v) > 0"), "_v")
    width = -(-length // parts)
    filler = F.array_repeat(F.lit(0).cast("long"), parts * width - length)
    rows = rows.withColumn("_v", F.concat("_v", filler))
    out = T.StructType([*[T.StructField(n, vectors.schema[n].dataType) for n in names], T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())])
    seeds = rows.orderBy(F.col(f"k{names.index(id_col)}").asc_nulls_last(), "_v").limit(entries).select("_v").collect()
    if not seeds:
        return vectors.sparkSession.createDataFrame([], out), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([s[0] for s in seeds], np.int64).reshape(len(seeds), parts, width).transpose(1, 0, 2)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch["_v"].flatten().to_numpy().reshape(batch.num_rows, -1).astype("<i4")
                columns = [*batch.columns[:-1], pa.array([r.tobytes() for r in x], pa.binary()), pa.nulls(len(x), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "_x", "_state"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("_x", T.BinaryType()), T.StructField("_state", T.BinaryType())])
    state, history = rows.mapInArrow(packed, schema), codebooks[:, None]
    held = None
    for _ in range(rounds):
        # Kept on executors' disks; a lost executor's rows are computed again from the table, row by row.
        state = _assigned(state, history).persist(StorageLevel.DISK_ONLY)
        codebooks = _moved(state, codebooks)
        history = np.concatenate([history, codebooks[:, None]], axis=1)
        if held is not None:
            held.unpersist()
        held = state

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _parts(batch, parts)
                entry = np.frombuffer(b"".join(batch["_state"].to_pylist()), STATE).reshape(x.shape[:2])["entry"]
                error = squared(x, codebooks[np.arange(parts), entry]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array([e.tobytes() for e in entry], pa.binary()), pa.array(error)], [*batch.schema.names[:-2], "codes", "error"])

    final = T.StructType([*schema.fields[:-2], *out.fields[-2:]])
    result = _assigned(state, history).mapInArrow(coded, final).checkpoint()
    if held is not None:
        held.unpersist()
    return result.toDF(*out.names), codebooks
