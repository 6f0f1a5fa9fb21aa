"""Personal data in texts: fixed patterns, and spans found by a semi-Markov random field.

The patterns give the base spans: e-mail addresses, IP addresses, card numbers and phone
numbers. A semi-Markov conditional random field adds what they miss, such as access keys
and numbers in unusual notation. It scores whole candidate spans of up to ``MOST_WORDS``
words (shape, digits, check sum, words before); dynamic programming then chooses
boundaries and kinds of all spans of a passage together. Only words with a digit or an
at sign can be part of a span, and each run of such words is a passage.

The field is trained on passages of at most about ``sample`` texts, labelled by the
patterns and by assignments of keys (``token = ...``). Added spans never touch base ones.

Defined results: null and empty texts have no spans; repeated rows get equal results;
without passages to learn from only base spans are found; other columns are carried along.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.llm.arrow_columns import with_arrow_column

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key")
MOST_WORDS = 5

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_KEY = re.compile(r"(?i:token|secret|password|api[_-]?key)\s*[=:]\s*[\"']?([A-Za-z0-9+/_-]{16,})")
_TRIGGER = re.compile(r"[0-9@]\S*")
_SPACE = re.compile(r"\s")
_FIRST = re.compile(r"[A-Za-z0-9+(@]")
_LAST = re.compile(r"[A-Za-z0-9)]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            found.append(("email", start, host.end()))
            done = host.end()
        at = text.find("@", max(at + 1, done))
    return found


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind; offsets in code points."""
    found = _emails(text)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]  # a part may have more zeros than a number may have digits
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group()) if m.end() - m.start() <= 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple:
    return span[1], KINDS.index(span[0]), span[2]


class Passage:
    """A run of words with digits or at signs, and the two words before it."""

    def __init__(self, text: str, words: list[tuple[int, int]]):
        self.text, self.words = text, words
        self.before = " ".join(text[max(0, words[0][0] - 24) : words[0][0]].split()[-2:]).lower()

    def span(self, i: int, j: int) -> tuple[int, int]:
        return self.words[i][0], self.words[j - 1][1]

    def features(self, i: int, j: int) -> list[str]:
        """What a candidate span of the words i to j - 1 looks like as a whole."""
        start, end = self.span(i, j)
        own = self.text[start:end]
        shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", own))
        digits = re.sub("[^0-9]", "", own)
        letters = re.search("[A-Za-z]", own)
        out = ["any", f"words {j - i}", f"shape {re.sub('9{5,}', '9+', shape)[:24]}", f"tail {shape[-8:]}", f"digits {len(digits)}"]
        out.append(f"before {self.before if i == 0 else '-'}")
        if "@" in own:
            out.append("at sign")
        if not letters and len(digits) >= 12:
            out.append(f"check sum {luhn(digits)}")
        if letters and " " not in own and len(own) >= 16:
            out.append(f"mixed {'hex' if re.fullmatch('[0-9a-f]+', own) else 'plain' if own.isalnum() else 'other'}")
        return out


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A word without the marks at its edges, looked at from both ends; empty if nothing is left."""
    first = _FIRST.search(text, start, end)
    if not first:
        return start, start
    while end > first.start() and not _LAST.match(text, end - 1):
        end -= 1
    return first.start(), end


def passages(text: str) -> list[Passage]:
    words, found = [], []
    at = 0
    while m := _TRIGGER.search(text, at):
        start = m.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        if words and text[at:start].strip(" "):
            found.append(words)
            words = []
        first, last = _trimmed(text, start, m.end())
        if first < last:
            words.append((first, last))
        at = m.end()
    if words:
        found.append(words)
    return [Passage(text, w) for w in found]


class SemiMarkovField:
    """Weights of span features by kind; words outside spans score zero."""

    def __init__(self):
        self.weights: dict[str, list[float]] = {}

    def _scores(self, passage: Passage) -> dict[tuple[int, int], tuple[list[str], list[float]]]:
        """Score of each kind for every candidate span."""
        out, n = {}, len(passage.words)
        for i in range(n):
            for j in range(i + 1, min(i + MOST_WORDS, n) + 1):
                features = passage.features(i, j)
                known = [w for f in features if (w := self.weights.get(f))]
                out[i, j] = features, [sum(w[k] for w in known) for k in range(len(KINDS))]
        return out

    def decode(self, passage: Passage) -> list[Span]:
        """The best cut of the passage into spans and words outside."""
        n, scores = len(passage.words), self._scores(passage)
        best: list[tuple[float, int, int | None]] = [(0.0, 0, None)]
        for j in range(1, n + 1):
            options = [(best[j - 1][0], j - 1, None)]
            for i in range(max(0, j - MOST_WORDS), j):
                options += [(best[i][0] + s, i, k) for k, s in enumerate(scores[i, j][1])]
            best.append(max(options, key=lambda o: o[0]))
        found, j = [], n
        while j:
            _, i, kind = best[j]
            if kind is not None:
                found.append((KINDS[kind], *passage.span(i, j)))
            j = i
        return found

    def learn(self, labelled: list[tuple[Passage, dict[tuple[int, int], int]]], rounds: int = 4, rate: float = 0.5) -> None:
        """Raises the likelihood of the labelled cuts (adaptive gradient steps)."""
        history: dict[str, list[float]] = defaultdict(lambda: [1e-6] * len(KINDS))
        for _ in range(rounds):
            for passage, truth in labelled:
                n, scores = len(passage.words), self._scores(passage)
                ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
                for j in range(1, n + 1):
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i in range(max(0, j - MOST_WORDS), j) for s in scores[i, j][1])])
                for i in range(n - 1, -1, -1):
                    behind[i] = _log_sum([behind[i + 1], *(behind[j] + s for j in range(i + 1, min(i + MOST_WORDS, n) + 1) for s in scores[i, j][1])])
                for (i, j), (features, own) in scores.items():
                    for k, s in enumerate(own):
                        step = (truth.get((i, j)) == k) - math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[n]))
                        if abs(step) > 1e-3:
                            for f in features:
                                history[f][k] += step * step
                                self.weights.setdefault(f, [0.0] * len(KINDS))[k] += rate * step / math.sqrt(history[f][k])


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 600, per_text: int = 20, passage_chars: int = 400
) -> SemiMarkovField:
    """Trains on the first ``per_text`` passages of about ``sample`` texts that have any, drawn by a hash.

    ``passage_chars`` is the most that it learns from one passage. These bounds hold for training only.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    texts = texts.where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, sample / max(texts.count(), 1))
    drawn = texts.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)

    def surroundings():
        """Each passage with what stands around it, instead of the whole text; long runs in parts."""

        def one(column: pa.Array) -> pa.Array:
            out = []
            for text in column.to_pylist():
                own = []
                for p in passages(text):
                    for at in range(0, len(p.words), 12):
                        words = p.words[at : at + 12]
                        own.append(text[max(0, words[0][0] - 24) : words[0][0]][-24:] + text[words[0][0] : words[-1][1]][:passage_chars])
                out.append(own[:per_text])
            return pa.array(out, pa.list_(pa.string()))

        return one

    cut = with_arrow_column(drawn, "parts", T.ArrayType(T.StringType()), F.col("text"), surroundings)
    parts = sorted(r["part"] for r in cut.select(F.explode("parts").alias("part")).collect())
    labelled = []
    for text in parts:
        truth = {s[1:]: KINDS.index(s[0]) for s in base_spans(text)}
        truth |= {m.span(1): KINDS.index("key") for m in _ASSIGNED_KEY.finditer(text)}
        for passage in passages(text):
            n = len(passage.words)
            own = {(i, j): truth[passage.span(i, j)] for i in range(n) for j in range(i + 1, min(i + MOST_WORDS, n) + 1) if passage.span(i, j) in truth}
            labelled.append((passage, own))
    field = SemiMarkovField()
    field.learn(labelled)
    return field


def personal_spans(text: str | None, field: SemiMarkovField) -> list[Span]:
    """Base spans and those that the field adds, by start, then kind."""
    if not text or not _TRIGGER.search(text):
        return []
    spans = base_spans(text)
    added = []
    for passage in passages(text):
        for kind, start, end in field.decode(passage):
            if not any(start < s[2] and s[1] < end for s in spans):
                added.append((kind, start, end))
    return sorted([*spans, *added], key=_order)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in brackets; spans that touch become one."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if spans else text


def find_personal_data(docs: DataFrame, field: SemiMarkovField, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (exclusive, code points) and whether a pattern found it."""
    parts = [("kind", T.StringType(), pa.string()), ("start", T.IntegerType(), pa.int32()), ("end", T.IntegerType(), pa.int32())]
    parts.append(("base", T.BooleanType(), pa.bool_()))
    kind = pa.list_(pa.struct([(n, a) for n, _, a in parts]))

    def found(text: str | None) -> list[dict]:
        spans = personal_spans(text, field)
        base = set(base_spans(text)) if spans else set()
        return [{"kind": s[0], "start": s[1], "end": s[2], "base": s in base} for s in spans]

    schema = T.ArrayType(T.StructType([T.StructField(n, t) for n, t, _ in parts]))
    return with_arrow_column(
        docs, "spans", schema, F.col(text_col).cast("string"), lambda: lambda texts: pa.array(map(found, texts.to_pylist()), kind)
    )


def mask_personal_data(docs: DataFrame, field: SemiMarkovField, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets."""

    def convert():
        return lambda texts: pa.array([masked(t, personal_spans(t, field)) for t in texts.to_pylist()], pa.string())

    return with_arrow_column(docs, text_col, T.StringType(), F.col(text_col).cast("string"), convert)
