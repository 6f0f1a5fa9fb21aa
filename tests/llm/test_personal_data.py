"""Base spans against the plain patterns, and what the trained field adds. All personal data is made up."""

from __future__ import annotations

import random
import re
import time

from regstats.llm import personal_data as P

TEXTS = [
    "write to jo.x%1@mail-1.example.com_y@b.c, or a@b; a@@b.cc @x.yy",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 5500000000000004 0000 00",
    "call +1 (678) 555-5272 now, +12 34, +1 2345 6789 01234567 or ++49 (0)30 123456-",
    "1" * 30000,
    "é日本 +44 20 7946 0958 ñ@ñ.com é@x.com",
    "",
]


def plain_spans(text):
    """The patterns as they stand, over the whole text."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    if len(text) < 10000:
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if max(map(int, m.group().split("."))) <= 255:
                found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub(r"\D", "", m.group())
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
        if 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], P.KINDS.index(s[0])))


def test_base_spans_are_those_of_the_patterns():
    for text in TEXTS:
        expected = plain_spans(text) if len(text) < 10000 else []
        assert P.base_spans(text) == expected, text[:60]


def test_long_runs_take_no_more_than_their_length():
    started = time.process_time()
    assert P.base_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    field = P.SemiMarkovField()
    for text in ("漢" * 1_000_000 + "1", "1" + "漢" * 1_000_000, "漢1" * 200_000, "1 漢" * 100_000, "9" * 1_000_000):
        assert P.personal_spans(text, field) == P.base_spans(text)
    assert time.process_time() - started < 60


def all_cuts(begin: int, n: int):
    """Every way to cut the words from ``begin`` on into spans with a kind and words outside."""
    if begin == n:
        yield []
        return
    for rest in all_cuts(begin + 1, n):
        yield rest
    for end in range(begin + 1, min(begin + P.MOST_WORDS, n) + 1):
        for rest in all_cuts(end, n):
            for kind in range(len(P.KINDS)):
                yield [(begin, end, kind), *rest]


def test_field_finds_the_best_of_all_cuts():
    rng, field = random.Random(8), P.SemiMarkovField()
    for text in ("a1 b2", "+1 (2) 33", "x 4111 1111 ab@c.de 7", "1 2 3 4"):
        for passage in P.passages(text):
            n = len(passage.words)
            spans = [(i, j) for i in range(n) for j in range(i + 1, min(i + P.MOST_WORDS, n) + 1)]
            for feature in sorted({f for s in spans for f in passage.features(*s)}):
                field.weights[feature] = [rng.uniform(-1, 1) for _ in P.KINDS]
            score = {s: [sum(field.weights[f][k] for f in passage.features(*s)) for k in range(len(P.KINDS))] for s in spans}
            best = max(all_cuts(0, n), key=lambda cut: sum(score[i, j][k] for i, j, k in cut))
            assert sorted(field.decode(passage)) == sorted((P.KINDS[k], *passage.span(i, j)) for i, j, k in best)


def made_up_documents():
    rows = []
    for i in range(200):
        key = f"{i * 7919:08x}" * 5
        rows.append((i, f"words mail{i}@host{i % 7}.example.com then +1 ({200 + i}) 555-{1000 + i} and 10.{i}.3.4 or 17 apples"))
        rows.append((1000 + i, f'so token = "{key}" in version 2.{i % 9} of 1{i:03d} pages, 4111 1111 1111 1111 end'))
    return rows


def test_field_adds_keys_and_leaves_plain_numbers(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string")
    field = P.fit(docs)
    new = f'the token = "{"0badc0de" * 5}" has 17 apples in version 2.3'
    assert [s[0] for s in P.personal_spans(new, field)] == ["key"]
    assert P.masked(new, P.personal_spans(new, field)) == 'the token = "[key]" has 17 apples in version 2.3'
    mixed = "mail7@host1.example.com and 17 apples"
    assert P.masked(mixed, P.personal_spans(mixed, field)) == "[email] and 17 apples"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 2), (None, "a@b.cc", 3)], "doc_id long, text string, spans int")
    rows = P.find_personal_data(docs, P.fit(docs)).collect()
    assert sorted(len(r["spans"]) for r in rows) == [0, 0, 0, 1]
    assert rows[0].asDict().keys() == {"doc_id", "text", "spans"}
    assert P.mask_personal_data(docs.where("false"), P.fit(docs.where("false"))).count() == 0
