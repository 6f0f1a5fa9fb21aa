"""Order-sensitive fingerprints of equal, edited, reordered and unrelated texts."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regstats.llm.order_minhash import BIN_BITS, BINS, KEPT, as_text, likeness, order_minhash


def compare(spark, pairs):
    frame = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    a, b = order_minhash(F.col("a")), order_minhash(F.col("b"))
    rows = frame.select("i", likeness(a, b).alias("near"), as_text(a).alias("fa"), as_text(b).alias("fb")).orderBy("i").collect()
    return [(r["near"], r["fa"] == r["fb"]) for r in rows]


def test_likeness_follows_edits(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    text = " ".join(words)
    shuffled = [words[i : i + 2] for i in range(0, 600, 2)]
    rng.shuffle(shuffled)
    edited = list(words)
    edited[300] = "new"
    other = " ".join(f"v{rng.randrange(5000)}" for _ in range(600))
    near = compare(
        spark,
        [
            (text, text),
            (text, " ".join(edited)),
            (text, " ".join(words[:400] + other.split()[:200])),
            (text, " ".join(w for pair in shuffled for w in pair)),
            (text, other),
        ],
    )
    assert near[0] == (1.0, True)
    assert 0.8 < near[1][0] < 1 or near[1][0] == 1.0
    assert near[1][0] > near[2][0] > near[3][0] and near[2][0] > 0.1
    assert near[4][0] == 0


def test_odd_texts(spark):
    near = compare(spark, [(None, ""), (None, "a"), ("a", "a"), ("a", " a\n"), ("a", "b"), ("a b", "b a"), ("x " * 5000, "x " * 5000)])
    assert [n for n, _ in near] == [1.0, 0.0, 1.0, 1.0, 0.0, 0.0, 1.0]
    assert near[0][1] and not near[1][1] and near[6][1]


def test_repetitions_count(spark):
    near = compare(spark, [("x y z " * 3, "x y z " * 1000), ("x y z " * 900, "x y z " * 1000), ("x y z " * 9, "x y z " * 9)])
    assert near[0][0] < 0.2 and 0.5 < near[1][0] < 1 and near[2] == (1.0, True)


def plain_signature(text: str) -> list[int | None]:
    """Numbers each repeat of a word pair, keeps each bin's smallest and hashes them in text order."""

    def hashed(values: list[bytes]) -> int:
        seed = 42
        for value in values:
            seed = xxh64_intdigest(value, seed)
        return seed

    def high(h: int) -> int:
        return h >> 1 >> 28 << 28

    words = re.findall(r"[^ \t-\r]+", text)
    seen, bins = Counter(), defaultdict(list)
    for at in range(max(len(words) - 1, min(len(words), 1))):
        run = high(hashed([w.encode() for w in words[at : at + 2]]))
        before, seen[run] = seen[run], seen[run] + 1
        if before:
            run = high(hashed([struct.pack("<q", run), struct.pack("<i", before)]))
        bins[run >> 63 - BIN_BITS].append((run, at))
    out = []
    for b in range(BINS):
        kept = sorted(sorted(bins[b])[:KEPT], key=lambda r: r[1])
        out.append(hashed([struct.pack("<q", run) for run, _ in kept]) & 0xFFFFFFFF if kept else None)
    return out


def test_signatures_are_those_of_a_plain_search(spark):
    rng = random.Random(3)
    texts = ["", "one", "a b", "x y z " * 40] + [" ".join(f"w{rng.randrange(k)}" for _ in range(n)) for k in (3, 50, 5000) for n in (2, 30, 400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", order_minhash(F.col("text")).alias("s")).collect()
    for r in rows:
        assert r["s"] == plain_signature(texts[r["i"]]), texts[r["i"]][:40]
