"""Compounding, growth index, drawdown and risk summary on a five-month series."""

from __future__ import annotations

import datetime as dt

import pytest

from regstats.operators import returns as R
from regstats.sources.sheets import read_return_sheet

MONTHS = [dt.date(2002, 9, 1), dt.date(2002, 10, 1), dt.date(2002, 11, 1), dt.date(2002, 12, 1), dt.date(2003, 1, 1)]
PCT = [-10.0, 20.0, None, -25.0, 10.0]


@pytest.fixture(scope="module")
def series(spark):
    rows = [("w", "A", m, None if p is None else p / 100) for m, p in zip(MONTHS, PCT)]
    return spark.createDataFrame(rows, "workbook string, fund string, month date, ret double")


def _by_month(df, col):
    return [r[col] for r in df.orderBy("month").collect()]


def test_cumulative(series):
    assert _by_month(R.cumulative_return(series), "cum_pct") == [-10.0, 8.0, None, -19.0, -10.9]


def test_growth_index(series):
    pin = _by_month(R.growth_index(series, mode="pin"), "idx")
    reb = _by_month(R.growth_index(series, mode="rebase"), "idx")
    assert pin[0] == 1.0 and pin[2] is None
    assert [round(v, 6) for v in (pin[1], pin[3], pin[4])] == [1.08, 0.81, 0.891]
    assert [round(v, 6) if v is not None else None for v in reb] == [1.0, 1.2, None, 0.9, 0.99]
    missing = R.growth_index(series, base=dt.date(1999, 1, 1))
    assert all(v is None for v in _by_month(missing, "idx"))


def test_drawdown_skips_null_months(series):
    dd = R.drawdown_curve(series)
    assert dd.count() == 4
    assert min(r["drawdown"] for r in dd.collect()) == pytest.approx(-0.25)


def test_risk_summary(series):
    r = R.risk_summary(series).first()
    assert r["months"] == 5
    assert (r["ann_return_pct"], r["volatility_pct"], r["ratio"], r["max_drawdown_pct"], r["positive_pct"]) == (
        -24.19,
        69.82,
        -0.35,
        -25.0,
        40.0,
    )


def test_single_month_and_first_month_loss(spark):
    one = spark.createDataFrame([("w", "B", dt.date(2010, 1, 1), -0.05)], "workbook string, fund string, month date, ret double")
    r = R.risk_summary(one).first()
    assert r["volatility_pct"] is None and r["ratio"] is None and r["max_drawdown_pct"] == 0.0


def test_return_sheet_reader(spark):
    cells = [
        ("rent_real_1.xls", "s", 0, 0, "Title"),
        ("rent_real_1.xls", "s", 3, 0, "Fecha"),
        ("rent_real_1.xls", "s", 4, 0, "2002-09-30"),
        ("rent_real_1.xls", "s", 4, 1, "1.5"),
        ("rent_real_1.xls", "s", 4, 2, "-"),
        ("rent_real_1.xls", "s", 5, 0, "31-10-2002"),
        ("rent_real_1.xls", "s", 5, 1, "n.d."),
        ("rent_real_1.xls", "s", 6, 0, "2002-10-15 00:00:00"),
        ("rent_real_1.xls", "s", 6, 1, "9.9"),
        ("rent_real_1.xls", "s", 7, 0, "Fuente: nota"),
        ("rent_real_1.xls", "s", 8, 0, "2002-02-30"),
    ]
    df = spark.createDataFrame(cells, "workbook string, sheet string, row_idx int, col_idx int, text string")
    got = {(r["fund"], r["month"]): (r["row_idx"], r["ret_pct"]) for r in read_return_sheet(df).collect()}
    assert len(got) == 10
    assert got[("A", dt.date(2002, 9, 1))] == (4, 1.5)
    assert got[("B", dt.date(2002, 9, 1))] == (4, None)
    assert got[("A", dt.date(2002, 10, 1))] == (5, None)


def test_unit_value_returns_by_month(spark):
    def export(year, *lines):
        return (year, "A", "\n".join(["Fecha;Uno Valor Cuota;Uno Valor Patrimonio;Dos Valor Cuota", *lines]))

    rows = [
        export("2023", "2023-12-30;1.000,00;5;7", "2023-12-31;;5;8", "2024-01-01;9;9;9", "no date;1;1;1", ""),
        export("2024", "2024-01-31;1.100,00;5;-", "2024-01-31;1.200,00;5;", "2024-02-30;1;1;1", "2024-03-01;1.300,00;5;10"),
        ("2022", "B", None),
    ]
    found = R.unit_value_returns(spark.createDataFrame(rows, "year string, fund string, text string")).collect()
    got = {(r["manager"], str(r["month"])): (str(r["day"]), r["unit_value"], r["return_pct"]) for r in found}
    assert got == {
        ("Uno", "2023-12-01"): ("2023-12-30", 1000.0, None),
        ("Uno", "2024-01-01"): ("2024-01-31", 1200.0, pytest.approx(20.0)),
        ("Uno", "2024-03-01"): ("2024-03-01", 1300.0, None),
        ("Dos", "2023-12-01"): ("2023-12-31", 8.0, None),
        ("Dos", "2024-03-01"): ("2024-03-01", 10.0, None),
    }
