"""Repeated word windows against a plain search over all of them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from regstats.llm import recompression, repeats


def plain_removal(docs, width=20):
    """id to (words, removed, kept words) by listing every window in order."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = [False] * len(words)
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                covered[i : i + width] = [True] * width
            else:
                seen[window] = 1
        kept = [w for w, c in zip(words, covered) if not c]
        out[doc_id] = (len(words), sum(covered), kept)
    return out


def made_up_texts(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(20, 60))] for _ in range(6)]
    texts = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randint(1, 40))]
        texts.append((i * 7 % 120 + 1, rng.choice([" ", "\n", " \t "]).join(words)))
    texts += [(200, texts[3][1]), (201, texts[3][1]), (202, "a " * 300), (203, "a b c " * 90), (204, ""), (205, None)]
    return texts + [(206, "x y " * 30), (207, " ".join(passages[0]) + " " + " ".join(passages[0]))]


def test_same_words_removed_as_by_listing_all_windows(spark, monkeypatch):
    docs = made_up_texts()
    expected = plain_removal(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(frame).collect()}
    assert got.keys() == expected.keys()
    for doc_id, (n, removed, kept) in expected.items():
        row = got[doc_id]
        assert (row["n_words"], row["n_removed"]) == (n, removed), doc_id
        assert re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") == kept, doc_id
    assert got[205]["text"] is None


def test_batches_that_split_an_anchor(spark):
    """One passage in very many texts spans several batches of the task that owns it."""
    passage = " ".join(f"w{i}" for i in range(30))
    docs = [(i, f"{passage} own{i}") for i in range(500)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        got = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(9)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got[0] == 0 and set(got[i] for i in range(1, 500)) == {30}


def test_odd_rows_and_names(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage, 5), (1, passage, 5), (None, passage, 7), (2, passage, None), (3, "short", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, first long").withColumnRenamed("first", "last")
    got = sorted((r["doc_id"] or 0, r["n_removed"], r["text"]) for r in repeats.remove_repeats(frame).collect())
    assert got == [(0, 0, passage), (1, 0, passage), (1, 0, passage), (2, 25, ""), (3, 0, "short")]
    assert repeats.remove_repeats(frame).columns == ["doc_id", "text", "last", "n_words", "n_removed"]
    assert repeats.remove_repeats(frame.where("false")).count() == 0


def test_equal_windows_have_equal_names_wherever_they_stand():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 3, 4000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    starts = np.arange(len(words) - 20)
    anchor, _, key_1, key_2 = recompression.window_names(words, starts, 12)
    names = {}
    for i in starts.tolist():
        name = (anchor[i], key_1[i], key_2[i])
        assert names.setdefault(words[i : i + 12].tobytes(), name) == name
    assert len(set(names.values())) == len(names)


def test_white_space_between_kept_words_stays(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = [(1, passage), (2, f"kept\n\n{passage}  also\tkept \n")]
    got = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[2] == "kept\n\nalso\tkept \n"
    assert hashlib.sha256(got[1].encode()).digest() == hashlib.sha256(passage.encode()).digest()


def test_different_windows_around_a_frequent_line_stay(spark):
    """Hundreds of thousands of windows share one anchor; all of them differ."""
    line = F.lit(" ".join(f"line{i}" for i in range(18)))
    own = [F.concat(F.lit(f"{side}"), F.col("id")) for side in "abcdefgh"]
    docs = spark.range(0, 60_000, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *own[:4], line, *own[4:]).alias("text"))
    assert repeats.remove_repeats(docs).where("n_removed > 0").count() == 0


def test_windows_of_a_frequent_anchor_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_SHARE", 1)
    monkeypatch.setattr(repeats, "HOT_WINDOWS", 30)
    line = " ".join(f"line{i}" for i in range(18))
    docs = [(i, f"a{i} b{i} {line} c{i} d{i}") for i in range(300)]
    texts = spark.createDataFrame([(i, 0, text) for i, text in docs], "id long, turn long, text string")
    hot = repeats._hot_anchors(texts, 20)
    assert len(hot)
    rows = texts.mapInArrow(repeats._anchor_rows(20, hot), "anchor long, id long, place long, keys binary")
    assert rows.groupBy("anchor").count().agg(F.max("count")).first()[0] < 30

    docs = made_up_texts() + [(1000 + i, text) for i, text in docs] + [(2000 + i, text) for i, text in docs[:9]]
    expected = plain_removal(docs)
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in found} == {i: x[:2] for i, x in expected.items()}


def test_different_texts_that_share_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(4, f"{passage} end"), (4, f"a b c {passage}"), (4, "short"), (4, "short"), (9, f"{passage} x"), (5, None), (5, "y " * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {(r["doc_id"], r["n_words"]): r["n_removed"] for r in repeats.remove_repeats(frame).collect()}
    assert sorted([got[4, 26], got[4, 28]]) == [0, 25]
    assert (got[4, 1], got[9, 26], got[5, 0], got[5, 30]) == (0, 25, 0, 29)
