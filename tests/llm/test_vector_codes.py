"""Codebooks and codes against plain rounds over all vectors and entries."""

from __future__ import annotations

import numpy as np

from regstats.llm.vector_codes import STATE, Assigner, compress, squared

SCHEMA = "vec_id long, embedding array<float>, codes string"


def plain_rounds(x: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, list[str], list[int]]:
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = squared(x[:, :, None, :], books)
        code = distance.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(books[p])):
                    own = x[code[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(axis=0) // len(own)
    return books, [bytes(c.astype("u1")).hex() for c in code], distance.min(axis=2).sum(axis=1).tolist()


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(1200, 24)) / 8).astype(np.float32)
    x[200:600] = x[200]  # a third of the rows are one vector
    x[3] = x[5]  # two equal entries: the lower one is used
    odd = [(5000, None, ""), (5001, [float("inf")] * 24, ""), (5002, [None] * 24, ""), (5003, [1.0], ""), (5004, [1e30] * 24, "")]
    frame = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)] + odd, SCHEMA).repartition(5)
    coded, books = compress(frame, entries=16)
    want_books, codes, errors = plain_rounds(np.floor(x.astype(float) * 4096).astype(np.int64), 8, 16, 6)
    assert (books == want_books).all()
    got = {r["vec_id"]: (bytes(r["codes"]).hex(), r["error"]) for r in coded.collect()}
    assert got == dict(enumerate(zip(codes, errors)))


def test_few_rows_repeated_ids_and_other_lengths(spark):
    frame = spark.createDataFrame([(7, [1.0, 2.0, 3.0], "a"), (7, [1.0, 2.0, 3.0], "a"), (None, [0.0, 0.0, 0.0], "b")], "vec_id long, embedding array<double>, k0 string")
    coded, books = compress(frame, parts=2)
    assert books.shape == (2, 3, 2)
    assert sorted((r["k0"], bytes(r["codes"]), r["error"]) for r in coded.collect()) == [("a", b"\0\0", 0)] * 2 + [("b", b"\2\2", 0)]
    coded, books = compress(frame.where("false"))
    assert coded.count() == 0 and books.size == 0


def test_bounds_spare_most_searches():
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(3000, 4)) * 40 + rng.integers(0, 6, (3000, 1)) * 900).astype(np.int64)
    history = np.stack([x[:6], x[:6] + 3, x[:6] + 1])[:, np.argsort(x[:6, 0])]
    state, measured = np.zeros(len(x), STATE), []
    for turn in range(3):
        measured.append(Assigner(history[: turn + 1]).assign(x, state))
        assert (state["entry"] == squared(x[:, None, :], history[turn]).argmin(axis=1)).all()
    assert measured[0] == 3000 and max(measured[1:]) < 1500
