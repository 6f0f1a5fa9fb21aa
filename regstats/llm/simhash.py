"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half of the text's shingle hashes
have it set. Texts are linked if their fingerprints differ in at most two bits, and a
group is what links connect.

Candidates are found by the generalised pigeonhole principle. Bits that tend to be set
together form a partition. A fingerprint gets a threshold for each partition, the sum of
which is the allowed distance less the number of partitions plus one: every fingerprint
within that distance then stays within the threshold of at least one partition. For each
fingerprint, dynamic programming picks the thresholds with the fewest expected probes
and candidates, by how common its bits are. Each value within a threshold is a probe.

Fingerprints that met a candidate are verified without listing pairs: two fingerprints
are within two bits of each other exactly if they share a value one bit or less away
from both. At most 65 fingerprints lie around one value, so groups of copies of any size
give a number of links in proportion to their fingerprints.

Defined results: a null or blank text has fingerprint zero and is linked like any other;
repeated rows get the same group; a null id never names a group unless all ids in it are
null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regstats.llm.components import connected_components
from regstats.sources.tables import ensure_checkpoint_dir

BITS = 64
#: Bits in which linked fingerprints may differ; the check by shared values holds for two.
MAX_DISTANCE = 2
_CHUNK = 1 << 16
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of the word shingles (XXH64, seed 42) of a text."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    begins = (ends - sizes)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(begins), _CHUNK):
        part = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(begins[k : k + _CHUNK], ends[k : k + _CHUNK])]
        octets = np.array(part, ">u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[8 * i : 8 * i + 8] += np.bincount(octets[:, i], minlength=256) @ _BIT_OF_BYTE
    return int(np.packbits(2 * ones > len(begins)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fp``, the signed 64-bit fingerprint, of every row."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"id": part["id"], "fp": [simhash(x, shingle) for x in part["text"]]}).astype({"fp": "int64"})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInPandas(run, f"id {dict(texts.dtypes)['id']}, fp long")


def _bit_matrix(fps: np.ndarray) -> np.ndarray:
    return (fps.astype(np.int64).view(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)


def bit_counts(fps: DataFrame) -> np.ndarray:
    """How often two bits are set together, over all fingerprints (64 x 64, counted in tasks)."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for part in parts:
            bits = _bit_matrix(part["fp"].to_numpy()).astype(np.float64)
            total += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.astype(np.int64).ravel()})

    counts = fps.select("fp").mapInPandas(run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BITS * BITS)
    out[counts["pair"]] = counts["n"]
    return out.reshape(BITS, BITS)


def correlated_partitions(counts: np.ndarray, total: int, partitions: int) -> list[list[int]]:
    """Bits in groups of equal size; each bit joins the group with which it agrees most."""
    share = np.diag(counts) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(counts / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    groups = [[int(np.argmax(related.sum(axis=0)))]]
    while len(groups) < partitions:
        free = [b for b in range(BITS) if not any(b in g for g in groups)]
        groups.append([min(free, key=lambda b: (sum(related[b, g[0]] for g in groups), b))])
    room = -(-BITS // partitions)
    while free := [b for b in range(BITS) if not any(b in g for g in groups)]:
        bit, group = max(
            ((b, g) for b in free for g in groups if len(g) < room), key=lambda x: (related[x[0], x[1]].mean(), -x[0])
        )
        group.append(bit)
    return [sorted(g) for g in groups]


def _within(bits: np.ndarray, share: np.ndarray, most: int) -> np.ndarray:
    """Expected share of fingerprints at distance 0, up to 1, ... up to ``most`` in one partition."""
    same = np.where(bits == 1, share, 1 - share)
    exact = np.zeros((most + 1, len(bits)))
    exact[0] = 1
    for b in range(bits.shape[1]):
        exact[1:] = exact[1:] * same[:, b] + exact[:-1] * (1 - same[:, b])
        exact[0] = exact[0] * same[:, b]
    return np.cumsum(exact, axis=0)


def allocate(bits: list[np.ndarray], share: list[np.ndarray], total: int, distance: int) -> np.ndarray:
    """Threshold of every fingerprint for every partition (-1: not probed) by dynamic programming.

    The cost of a threshold is its number of probes plus the candidates expected there.
    """
    n, budget = len(bits[0]), distance - len(bits) + 1
    least = -len(bits)
    best = {0: (np.zeros(n), np.zeros((n, 0), np.int8))}
    for part, p in zip(bits, share):
        expected = _within(part, p, distance) * total
        probes = np.cumsum([_choose(part.shape[1], e) for e in range(distance + 1)])
        cost = np.vstack([np.zeros(n), expected + probes[:, None]])
        grown: dict[int, tuple] = {}
        for (spent, (so_far, picked)), t in product(best.items(), range(-1, distance + 1)):
            if not least <= spent + t <= distance:
                continue
            now = so_far + cost[t + 1]
            choice = np.hstack([picked, np.full((n, 1), t, np.int8)])
            if spent + t in grown:
                old, old_choice = grown[spent + t]
                better = now < old
                now, choice = np.where(better, now, old), np.where(better[:, None], choice, old_choice)
            grown[spent + t] = (now, choice)
        best = grown
    return best[budget][1]


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _flips(width: int, most: int) -> list[int]:
    """Bit masks with at most ``most`` of ``width`` bits set, fewest first."""
    found = [0]
    if most >= 1:
        found += [1 << i for i in range(width)]
    if most >= 2:
        found += [1 << i | 1 << j for i in range(width) for j in range(i)]
    return found


def candidates(fps: DataFrame, partitions: int = 2, distance: int = MAX_DISTANCE) -> DataFrame:
    """The distinct fingerprints ``fp`` for which a probe met another fingerprint."""
    counts, total = bit_counts(fps), fps.count()
    groups = correlated_partitions(counts, total, partitions)
    share = [np.diag(counts)[g] / max(total, 1) for g in groups]
    masks = [[np.array(_flips(len(g), t), np.int64) for t in range(distance + 1)] for g in groups]

    def keys(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every fingerprint's own value in each partition, and its probes around it."""
        for part in parts:
            fp = part["fp"].to_numpy()
            for at in range(0, len(fp), 2000):
                block = fp[at : at + 2000]
                bits = _bit_matrix(block)
                own = [bits[:, g] for g in groups]
                chosen = allocate(own, share, total, distance)
                for k, g in enumerate(groups):
                    value = (own[k] << np.arange(len(g), dtype=np.uint64)).sum(axis=1).astype(np.int64)
                    for t in range(distance + 1):
                        who = chosen[:, k] == t
                        if who.any():
                            probes = (value[who][:, None] ^ masks[k][t]).ravel()
                            near = len(masks[k][t])
                            yield pd.DataFrame(
                                {"part": k, "value": probes, "fp": np.repeat(block[who], near), "own": np.tile(np.arange(near) == 0, who.sum())}
                            )

    def values(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bits = _bit_matrix(part["fp"].to_numpy())
            for k, g in enumerate(groups):
                yield pd.DataFrame({"part": k, "value": (bits[:, g] << np.arange(len(g), dtype=np.uint64)).sum(axis=1).astype(np.int64)})

    probes = fps.select("fp").mapInPandas(keys, "part int, value long, fp long, own boolean")
    held = fps.select("fp").mapInPandas(values, "part int, value long").groupBy("part", "value").agg(F.count("*").alias("n"))
    met = probes.join(held, ["part", "value"]).where(F.col("n") > F.col("own").cast("int"))
    return met.select("fp").distinct()


def links(found: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within two bits of each other."""
    around = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(BITS)))
    near = found.select("fp", F.explode(F.transform(around, lambda m: m.bitwiseXOR(F.col("fp")))).alias("value"))
    met = near.groupBy("value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return met.select(F.array_min("fps").alias("b"), F.explode("fps").alias("a")).where("a != b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """``id``, ``fp`` and ``component``, the smallest id of the row's group, for every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    first = marked.groupBy("fp").agg(F.min("id").alias("first"))
    found = links(candidates(first.checkpoint()))
    grouped = first.join(connected_components(found).withColumnRenamed("node", "fp"), "fp", "left")
    root = F.coalesce("component", "fp")
    least = grouped.groupBy(root.alias("root")).agg(F.min("first").alias("component"))
    named = grouped.select("fp", root.alias("root")).join(least, "root").select("fp", "component")
    return marked.join(named, "fp").select("id", "fp", "component")
