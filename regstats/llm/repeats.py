"""Removal of word sequences that a corpus holds more than once.

A window of ``width`` consecutive words is a repeat if the same words also start
earlier: in a row with a smaller id, or further up in the same text. Every word that a
repeat covers goes; the first occurrence stays. Windows are judged on the input.

:mod:`regstats.llm.recompression` gives each window an anchor and a key that are equal
wherever the window's words are equal. Windows with one anchor in one place travel as
one row to the task that owns the anchor, which tells first occurrences from repeats
by the keys. Only the marks of repeats travel back to the texts.

An anchor with very many windows would outgrow its task. Such anchors are looked for in a
share of the texts first; their windows travel one by one, each to the task that owns
its anchor and key, and only the first of equal windows in a block of texts does. Which
anchors are found decides where windows meet, not which of them are repeats.

Defined results: a null text stays null and has no words; a row with a null id is
returned as it is and takes no part; rows that repeat an id and a text count as one and
come back alike; different texts that share an id stand one after another, by their hash; texts shorter than the window never change; an empty table gives an empty
result. Other columns are carried along, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from regstats.llm.arrow_columns import with_arrow_column
from regstats.llm.recompression import mix, window_names
from regstats.sources.tables import computed_once

#: Words that are named at once; bounds a task's memory, apart from a single longer text.
BLOCK_WORDS = 300_000
#: Different windows of one anchor, about, from which they travel one by one.
HOT_WINDOWS = 20_000
#: One of so many texts is read to find these anchors, and every text of more characters than ``LONG_TEXT``.
HOT_SHARE = 64
LONG_TEXT = 1_000_000
#: Bytes of a key that travel. Windows are only compared within one anchor, which has at most about
#: ``HOT_WINDOWS``: the chance that 48 bits fail to tell all of these apart is below one in a million.
KEY_BYTES = 6
#: A place is a word's number in its text, plus this times the text's number among those of one id.
TEXT_STEP = 1 << 32
WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def _blocks(ids, turns, texts):
    """Id, number and words of the texts, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for doc_id, turn, text in zip(ids, turns, texts):
        words = text.encode().split()
        block.append((doc_id, turn, words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _packed(keys: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values that hold ``counts[i]`` keys each, ``KEY_BYTES`` of every key."""
    offsets = np.concatenate(([0], np.cumsum(counts * KEY_BYTES))).astype(np.int32)
    held = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(held)])


def _unpacked(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All keys in a row, and how many each value holds."""
    ends = np.frombuffer(keys.buffers()[1], np.int32)[keys.offset : keys.offset + len(keys) + 1]
    held = np.frombuffer(keys.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].reshape(-1, KEY_BYTES)
    whole = np.zeros((len(held), 8), np.uint8)
    whole[:, :KEY_BYTES] = held
    return whole.view("<u8").ravel(), np.diff(ends) // KEY_BYTES


def _named_blocks(batches: Iterator[pa.RecordBatch], width: int):
    """Id, start, anchor, place of the anchor and key of all windows, block by block, and which start earlier in it."""
    for batch in batches:
        for block in _blocks(*(column.to_pylist() for column in batch.columns)):
            block = sorted((x for x in block if len(x[2]) >= width), key=lambda x: x[:2])
            if not block:
                continue
            sizes = np.array([len(words) for *_, words in block])
            begins = np.cumsum(sizes) - sizes
            hashed = np.fromiter((xxh3_64_intdigest(w) for *_, words in block for w in words), np.uint64, sizes.sum())
            windows = sizes - width + 1
            text = np.repeat(np.arange(len(block)), windows)
            start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
            anchor, place, key, _ = window_names(hashed, begins[text] + start, width)
            key &= np.uint64((1 << 8 * KEY_BYTES) - 1)
            ids, turns = (np.array(column, np.int64)[text] for column in list(zip(*block))[:2])
            start = start + turns * TEXT_STEP
            _, first, which = np.unique(mix(anchor) + key, return_index=True, return_inverse=True)
            first = first[which]
            yield text, ids, start, anchor, place, key, (ids[first] != ids) | (start[first] != start)


def _anchor_counts(width: int):
    """Texts to the number of different windows that each anchor has in a block."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, anchor, _, _, repeat in _named_blocks(batches, width):
            found, n = np.unique(anchor[~repeat], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return counts


def _hot_anchors(texts: DataFrame, width: int) -> np.ndarray:
    """Anchors with about ``HOT_WINDOWS`` different windows or more, sorted."""
    long = F.char_length("text") > LONG_TEXT
    some = texts.where((F.pmod(F.xxhash64("id"), F.lit(HOT_SHARE)) == 0) | long)
    counts = some.mapInArrow(_anchor_counts(width), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * HOT_SHARE >= HOT_WINDOWS).select("anchor").collect()
    return np.sort(np.array([r["anchor"] for r in found], np.int64).view(np.uint64))


def _anchor_rows(width: int, hot: np.ndarray):
    """Texts to one row for each anchor in place: its windows' start, number and keys.

    Windows of the ``hot`` anchors have a row each, under a name made of anchor and key.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ids, start, anchor, place, key, repeat in _named_blocks(batches, width):
            alone = np.isin(anchor, hot)
            anchor = np.where(alone, mix(anchor ^ mix(key)), anchor)
            # Neighbours that start earlier in this block share a row: it needs no comparison elsewhere.
            apart = alone[1:] & ~(repeat[1:] & repeat[:-1])
            new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (place[1:] != place[:-1]) | apart)))
            count = np.diff(np.append(new, len(text)))
            known = np.logical_and.reduceat(repeat, new)
            # Spread evenly: their anchors may be very frequent.
            spread = mix(ids[new].astype(np.uint64) ^ mix(start[new].astype(np.uint64)))
            # Such a row has the number of its windows in place of keys, and a negative place.
            keys = key[np.repeat(~known, count) | np.isin(np.arange(len(key)), new)]
            counts = np.where(known, 1, count)
            keys[(np.cumsum(counts) - counts)[known]] = count[known]
            places = np.where(known, ~start[new], start[new])
            names = np.where(known, spread, anchor[new]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(ids[new]), pa.array(places), _packed(keys, counts)], ["anchor", "id", "place", "keys"])

    return rows


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, id and place to the places of windows that started before."""
    last, seen = None, {}  # the last anchor may go on in the next batch: its keys and where they stood first
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, start = (batch.column(i).to_numpy() for i in range(3))
        key, count = _unpacked(batch.column(3))
        whole = start < 0  # known to be repeats; they are compared with none
        own = (np.cumsum(count) - count)[whole]
        spans = [(ids[whole], ~start[whole], ~start[whole] + key[own].astype(np.int64) - 1)]
        key, count = np.delete(key, own), np.where(whole, 0, count)
        row = np.repeat(np.arange(len(count)), count)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        _, first, which = np.unique(mix(anchor[row].view(np.uint64)) + key, return_index=True, return_inverse=True)
        first = first[which]
        gone = (ids[row][first] != ids[row]) | (place[first] != place)
        if last == anchor[0]:
            for i in np.flatnonzero(row < np.searchsorted(anchor, last, side="right")).tolist():
                gone[i] = seen.get(int(key[i]), (ids[row[i]], place[i])) != (ids[row[i]], place[i]) or gone[i]
        else:
            seen = {}
        if last != anchor[-1]:
            last, seen = anchor[-1], {}
        for i in range(np.searchsorted(row, np.searchsorted(anchor, last)), len(row)):
            seen.setdefault(int(key[i]), (ids[row[i]], place[i]))

        # Neighbouring repeats of a row are one span.
        opens = gone & np.concatenate(([True], ~gone[:-1] | (row[1:] != row[:-1])))[: len(gone)]
        closes = gone & np.concatenate((~gone[1:] | (row[1:] != row[:-1]), [True]))[: len(gone)]
        spans.append((ids[row[opens]], place[opens], place[closes]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*spans)], ["id", "first", "last"])


def _without(text: str, spans: list, width: int) -> tuple[str, int, int]:
    """The text without the words that windows starting in ``spans`` cover; words in all, removed."""
    raw = text.encode()
    if not spans:
        return text, len(raw.split()), 0
    begins = [m.start() for m in WORD.finditer(raw)]
    covered = np.zeros(len(begins) + 1, np.int64)
    for first, last in spans:
        covered[first] += 1
        covered[min(last + width, len(begins))] -= 1
    covered = np.cumsum(covered[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], ~covered, [False])).astype(np.int8)))
    at = [0 if edges.size and edges[0] == 0 else None, *begins, len(raw)]
    kept = b"".join(
        raw[0 if first == 0 else at[first + 1] : at[end + 1]] for first, end in zip(edges[::2].tolist(), edges[1::2].tolist())
    )
    return kept.decode(), len(begins), int(covered.sum())


def _compressed(texts: pa.Array) -> pa.Array:
    """Texts as they travel to meet their marks: their length in bytes, then the compressed bytes."""
    raw = [None if t is None else t.encode() for t in texts.to_pylist()]
    return pa.array([None if t is None else len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in raw], pa.binary())


def _expanded(held: bytes | None) -> str | None:
    return None if held is None else pa.decompress(held[8:], int.from_bytes(held[:8], "little"), "zstd", asbytes=True).decode()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """``docs`` with repeats cut out of the text, and how many words it had and lost.

    Adds ``n_words`` and ``n_removed`` (columns of these names are replaced). White
    space between kept words stays as it was.
    """
    if not 8 <= width <= 60:
        raise ValueError("width must be from 8 to 60 words")
    own_id, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    numbered, turn = docs, F.lit(0)
    # Different texts that share an id are numbered. Most tables have none, and need no join.
    hashed = docs.where(own_id.isNotNull() & text.isNotNull()).select(own_id.alias("_id"), F.xxhash64(text).alias("_hash"))
    shared = computed_once(hashed.groupBy("_id").agg(F.sort_array(F.collect_set("_hash")).alias("_texts")).where("size(_texts) > 1"))
    if not shared.isEmpty():
        numbered = docs.join(shared, own_id == F.col("_id"), "left")
        turn = F.coalesce(F.array_position("_texts", F.xxhash64(text)) - 1, F.lit(0))
    texts = numbered.select(own_id.alias("id"), turn.cast("long").alias("turn"), text.alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    spans = (
        texts.mapInArrow(_anchor_rows(width, _hot_anchors(texts, width)), "anchor long, id long, place long, keys binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "place")
        .mapInArrow(_repeats, "id long, first long, last long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    )
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    at = [f.name for f in fields].index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for held, marks, turn in zip(*(batch.column(i).to_pylist() for i in (at, -2, -1))):
                text = _expanded(held)
                here = [(m["first"] - turn * TEXT_STEP, m["last"] - turn * TEXT_STEP) for m in marks or () if m["first"] // TEXT_STEP == turn]
                found.append((None, 0, 0) if text is None else _without(text, here, width))
            columns = batch.columns[:-2]
            columns[at] = pa.array([x[0] for x in found], pa.string())
            counts = [pa.array([x[i] for x in found], pa.int64()) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*columns, *counts], [f.name for f in schema.fields])

    kept = numbered.select(*(docs[f"`{f.name}`"] for f in fields), own_id.alias("_own"), turn.cast("long").alias("_turn"))
    own = with_arrow_column(kept, text_col, T.BinaryType(), kept[text_col].cast("string"), lambda: _compressed)
    joined = own.join(spans, own["_own"] == spans["id"], "left")
    return joined.select(*(own[f"`{f.name}`"] for f in fields), spans["_spans"], own["_turn"]).mapInArrow(cut, schema)
