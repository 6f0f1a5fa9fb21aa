"""Language identification in two levels: the family first, then the language.

Texts become shares of hashed byte trigrams of their lower-cased letters. Linear support
vector machines, one for each pair of classes, vote on the language family; those of the
chosen family then vote on its languages, so closely related languages are only ever told
from each other. The models are fitted on a bounded sample of labelled rows
(``per_language`` expected for each language, drawn by a hash of the id); the sampled
texts are turned into vectors in tasks, and only the vectors reach the driver.

Defined results: a text that is null or has no letter is ``und`` with score 0; so is every
text if no labelled text exists. A single learned language is predicted with score 1.
Unlabelled rows are never learned from; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.llm.arrow_columns import with_arrow_column

UNKNOWN = "und"
DIMENSIONS = 4096
#: Families of ISO 639-1 codes; a language outside them is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "an ast ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "ar am he mt",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Bytes that are no letters count as spaces; parts of other alphabets' letters stay.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_BLOCK_CHARS = 4_000_000


def family(lang: str) -> str:
    return _FAMILY.get(lang.lower().split("-")[0], lang)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, and where each text's begin (one at least)."""
    raw = [b" " + t.lower().encode() + b"  " for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = _LETTERS[np.frombuffer(b"".join(raw), np.uint8)].astype(np.uint32)
    codes = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    codes = (codes ^ (codes >> np.uint32(15))) % np.uint32(DIMENSIONS - 1) + np.uint32(1)
    codes[(data[:-2] == 32) & (data[1:-1] == 32)] = 0  # runs of non-letters carry nothing
    return np.append(codes, np.zeros(2, np.uint32)).astype(np.int64), np.cumsum(sizes) - sizes


def _shares(text: str) -> np.ndarray:
    counts = np.bincount(_trigrams([text])[0], minlength=DIMENSIONS).astype(np.float32)
    counts[0] = 0
    return counts / max(counts.sum(), 1)


@dataclass
class PairwiseSvm:
    """Linear support vector machines, one for each pair of classes."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, DIMENSIONS), np.float32))

    @classmethod
    def fit(cls, x: np.ndarray, y: list[str], epochs: int = 200, decay: float = 1e-3) -> PairwiseSvm:
        classes = sorted(set(y))
        at = np.array([classes.index(c) for c in y])
        pairs, weights = list(combinations(range(len(classes)), 2)), []
        for a, b in pairs:
            rows = np.flatnonzero((at == a) | (at == b))
            own, sign = x[rows], np.where(at[rows] == a, 1.0, -1.0).astype(np.float32)
            balance = np.where(sign > 0, 0.5 / (sign > 0).sum(), 0.5 / (sign < 0).sum()).astype(np.float32)
            w = mean = np.zeros(x.shape[1], np.float32)
            for step in range(1, epochs + 1):  # subgradient descent on the hinge loss, averaged
                late = sign * (own @ w) < 1
                w = w - (decay * w - (balance * sign * late) @ own) / (decay * (step + 10))
                mean = mean + (w - mean) / step
            weights.append(mean)
        return cls(classes, pairs, np.array(weights, np.float32).reshape(-1, x.shape[1]))

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class with the most votes (ties: the larger sum of margins) and the mean confidence in it."""
        n = len(margins)
        if not self.pairs:
            return np.zeros(n, np.int64), np.ones(n)
        votes, sure = np.zeros((n, len(self.classes))), np.zeros((n, len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            p = 1 / (1 + np.exp(-np.clip(2 * margins[:, k], -30, 30)))
            sure[:, a] += p
            sure[:, b] += 1 - p
            votes[:, a] += p >= 0.5
            votes[:, b] += p < 0.5
        best = np.argmax(votes + sure / (2 * len(self.pairs) + 1), axis=1)
        return best, sure[np.arange(n), best] / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    """The family level and, for each family, its language level."""

    families: PairwiseSvm
    languages: list[PairwiseSvm]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        codes, begins = _trigrams(texts)
        levels = [self.families, *self.languages]
        weights = np.vstack([level.weights for level in levels])
        used = np.maximum(np.add.reduceat((codes > 0).astype(np.int64), begins), 1)
        margins = np.zeros((len(texts), len(weights)))
        for k, w in enumerate(weights):
            margins[:, k] = np.add.reduceat(w[codes], begins) / used
        ends = np.cumsum([len(level.weights) for level in levels])
        parts = np.split(margins, ends[:-1], axis=1)
        chosen, sure = self.families.predict(parts[0])
        names = np.empty(len(texts), object)
        for k, level in enumerate(self.languages):
            who = np.flatnonzero(chosen == k)
            best, score = level.predict(parts[k + 1][who])
            names[who] = np.array(level.classes, object)[best]
            sure[who] *= score
        return names.tolist(), sure


def fit(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 300
) -> LanguageModel | None:
    """Learns from about ``per_language`` texts of each language; None without labelled texts."""
    rows = labelled.select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")
    ).where(has_letter(F.col("text")) & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) / 1_000_000
    drawn = F.lit(False)
    for lang, n in counts.items():
        drawn = drawn | ((F.col("lang") == lang) & (share < min(1.0, per_language / n)))

    def vectors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"lang": part["lang"], "x": [_shares(t).tobytes() for t in part["text"]]})

    sample = rows.where(drawn).select("lang", "text").mapInPandas(vectors, "lang string, x binary").toPandas()
    sample = sample.sort_values(["lang", "x"])
    if sample.empty:
        return None
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, DIMENSIONS)
    x = np.sqrt(DIMENSIONS) * x
    langs = sample["lang"].tolist()
    groups = PairwiseSvm.fit(x, [family(v) for v in langs])
    within = []
    for name in groups.classes:
        own = [i for i, v in enumerate(langs) if family(v) == name]
        within.append(PairwiseSvm.fit(x[own], [langs[i] for i in own]))
    for level in (groups, *within):
        level.weights = level.weights * np.float32(np.sqrt(DIMENSIONS))
    return LanguageModel(groups, within)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (columns of these names are replaced)."""
    kept = docs.drop("lang_pred", "score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predicted(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        langs, scores, known = [UNKNOWN] * len(texts), np.zeros(len(texts)), [i for i, t in enumerate(texts) if t is not None]
        while known:
            size, n = 0, 0
            while n < len(known) and (n == 0 or size < _BLOCK_CHARS):
                size += len(texts[known[n]])
                n += 1
            block, known = known[:n], known[n:]
            found, sure = model.predict([texts[i] for i in block])
            scores[block] = sure
            for i, lang in zip(block, found):
                langs[i] = lang
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], fields=list(kind))

    name = "_language"
    while name in kept.columns:
        name += "_"
    # A text without a letter is handed over as null. Unlike a function in a projection, this
    # step runs once, however often its results are used.
    text = F.when(has_letter(F.col(text_col).cast("string")), F.col(text_col).cast("string"))
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    found = with_arrow_column(kept, name, schema, text, lambda: predicted)
    return found.select(*(F.col(f"`{c}`") for c in kept.columns), f"{name}.lang_pred", f"{name}.score")
