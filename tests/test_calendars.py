"""Month, quarter and weekday spines, and the partition plan."""

from __future__ import annotations

import datetime as dt

from regstats.operators import calendars as C


def _requests(spark, rows):
    full = [(i, ds, lo, hi, fund, dt.datetime(2025, 1, 1)) for i, (ds, lo, hi, fund) in enumerate(rows)]
    return spark.createDataFrame(full, "request_id bigint, dataset string, lo string, hi string, fund string, requested_at timestamp")


def test_spines(spark):
    req = _requests(spark, [
        ("carteras_agregadas", "202311", "202402", None),
        (" EEFF ", "2024", "2025", None),
        ("balance_d1", "2025", "2024", None),
        ("balance_d1", "202413", None, None),
        ("precios_if", "2024", None, None),
    ])
    months = C.month_spine(req).collect()
    by_req = {}
    for r in months:
        by_req.setdefault(r["request_id"], []).append(r["period"])
    assert sorted(by_req[0]) == ["202311", "202312", "202401", "202402"]
    assert len(by_req[1]) == 24 and 2 not in by_req and 3 not in by_req
    assert len([r for r in C.quarter_spine(req).collect() if r["request_id"] == 1]) == 8
    days = C.weekday_spine(req).orderBy("day").collect()
    assert len(days) == 262 and days[0]["key"] == "2024/ene/p20240101.zip"


def test_partition_plan(spark):
    req = _requests(spark, [
        ("ambos", "202401", None, None),
        ("eeff", "202401", "202403", None),
        ("valores_cuota", "2023", "2024", None),
        ("valores_cuota", "2024", None, " b "),
        ("balance_d1", "202413", None, None),
    ])
    plan = C.partition_plan(req).collect()
    rows = {(r["request_id"], r["dataset"], r["period"]): (r["fund"], r["valid"]) for r in plan}
    assert (0, "carteras_agregadas", "202401") in rows and (0, "carteras_inversion", "202401") in rows
    assert rows[(1, "eeff", "202402")] == (None, False) and rows[(1, "eeff", "202403")] == (None, True)
    assert rows[(2, "valores_cuota", "2023")] == ("C", True)
    assert rows[(3, "valores_cuota", "2024")] == ("B", True)
    assert rows[(4, "balance_d1", None)] == (None, False)
