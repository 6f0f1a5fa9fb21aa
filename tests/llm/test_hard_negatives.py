"""Hard negatives against a search through all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from regstats.llm import hard_negatives
from regstats.llm.hard_negatives import mine, summaries

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_pairs(rows: dict[int, tuple[int, np.ndarray]], every: int) -> set[tuple]:
    """What :func:`mine` should return, from the scores of all pairs."""
    out = set()
    for a, (label, x) in rows.items():
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, (other, y) in rows.items() if i != a)
        for s, p, _ in [t for t in scored if t[2] == label][:5]:
            fits = [(t, i) for t, i, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("strip_rows", [1 << 18, 700])
def test_equals_search_through_all_pairs(spark, monkeypatch, strip_rows):
    monkeypatch.setattr(hard_negatives, "STRIP_ROWS", strip_rows)
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(150, 20)), 10, axis=0) + rng.normal(size=(1500, 20)) * 0.4
    x[100:600] = x[100]  # a third of the rows are one vector
    rows = [(i, v.tolist(), int(label), "") for i, (v, label) in enumerate(zip(x.astype(np.float32), rng.integers(0, 4, 1500)))]
    held = {i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, v, label, _ in rows}
    odd = [(2000, None, 0, ""), (2100, [float("nan")] * 20, 0, ""), (2200, [None] * 20, 0, ""), (2300, [1.0], 0, ""), (2400, [1.0] * 20, None, "")]
    odd += [(None, [1.0] * 20, 1, ""), (2500, [1e30] * 20, 1, ""), rows[3], rows[100]]
    found = mine(spark.createDataFrame(rows + odd, SCHEMA), F.col("id") % 50 == 0)
    got = [tuple(r) for r in found.collect()]
    want = all_pairs(held, 50)
    assert want and len(got) == len(want) and set(got) == want


def test_no_rows_and_no_other_label(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.5, 0.5], 1, "")], SCHEMA)
    assert mine(frame, F.col("id") == 0).count() == 0
    assert mine(frame.where("false"), F.col("id") == 0).count() == 0


def test_summaries_bound_inner_products():
    rng = np.random.default_rng(1)
    x, y = rng.normal(2, 3, (40, 30)), rng.normal(-1, 2, (50, 30))
    exact, widths = x @ y.T, []
    for (m, d), (n, e) in zip(summaries(x), summaries(y)):
        middle, reach = m @ n.T, d @ e.T + 1e-9
        assert (np.abs(exact - middle) <= reach).all()
        widths.append(reach.mean())
    assert widths == sorted(widths, reverse=True)
