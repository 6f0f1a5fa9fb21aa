"""Rankings, flows, instrument names and comparisons, on made-up rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from regstats import queries as Q
from regstats.operators import instruments as IN
from regstats.operators import returns as R
from regstats.operators.members import instrument_returns
from regstats.operators.stored_panels import stored_panel_check
from tests.compare import same_rows

PANEL = "period string, fund string, manager string, metric string, instrument string, value double"


@pytest.fixture()
def table_folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_manager_ranking(spark, table_folder):
    rows = Q.unit_value_returns(spark, table_folder).collect()
    values = {(r["fund"], r["manager"], r["month"]): r["unit_value"] for r in rows}
    groups = defaultdict(list)
    for (fund, manager, month), value in values.items():
        for n in R.RANKED_MONTHS:
            back = month.year * 12 + month.month - 1 - n
            start = values.get((fund, manager, dt.date(back // 12, back % 12 + 1, 1)))
            if start is not None and start > 0 and value > 0:
                groups[fund, month, n].append((manager, 100 * (value / start - 1)))
    want = [(f, m, month, n, r, 1 + sum(o > r for _, o in g), len(g)) for (f, month, n), g in groups.items() for m, r in g]
    ok, diff = same_rows([tuple(r) for r in Q.manager_ranking(spark, table_folder).collect()], want)
    assert want and ok, diff


def test_equal_returns_share_a_rank_and_gaps_give_none(spark):
    rows = [("A", m, dt.date(2024, n, 1), v) for m, n, v in (("x", 1, 1.0), ("x", 4, 2.0), ("y", 1, 2.0), ("y", 4, 4.0), ("z", 1, 1.0), ("z", 4, 1.5), ("w", 2, 1.0), ("w", 4, 9.0), ("v", 1, 0.0), ("v", 4, 1.0))]
    found = R.manager_ranking(spark.createDataFrame(rows, "fund string, manager string, month date, unit_value double"))
    assert {(r["manager"], r["months"], r["rank"], r["managers"]) for r in found.collect()} == {("x", 3, 1, 3), ("y", 3, 1, 3), ("z", 3, 3, 3)}


def test_net_flows(spark):
    # Made-up exports: assets follow the unit value but for 500 that come in, and a gap of months.
    head = "Fecha;Norte Valor Cuota;Norte Valor Patrimonio"
    first = f"{head}\n2023-12-29;100,0;1.000"
    second = f"{head}\r\n2024-01-02;110,0;1.100\r\n2024-01-03;110,0;1.600\r\n2024-01-04;-;5\r\nnotes\r\n2024-04-01;100,0;9.000"
    exports = spark.createDataFrame([("2023", "A", first), ("2024", "A", second)], "year string, fund string, text string")
    got = {r["month"]: (r["manager"], r["day"].day, r["assets"], r["net_flow"]) for r in R.net_flows(exports).collect()}
    assert got == {dt.date(2023, 12, 1): ("Norte", 29, 1000.0, None), dt.date(2024, 1, 1): ("Norte", 3, 1600.0, 500.0), dt.date(2024, 4, 1): ("Norte", 1, 9000.0, None)}


def test_instrument_returns_take_one_price_a_day(spark):
    d1, d2 = dt.date(2023, 12, 29), dt.date(2024, 3, 1)
    rows = [("20231229", "m", 2, "X", d1, 10.0), ("20231229", "m", 3, "X", d1, 20.0), ("20240102", "a", 2, "X", d1, 40.0), ("20240301", "m", 2, "X", d2, 50.0), ("20240301", "m", 3, "X", d2, None), ("20240301", "m", 4, "x", d2, 5.0)]
    found = instrument_returns(spark.createDataFrame(rows, "period string, member string, line_no int, instrument string, day date, price double"))
    assert {tuple(r) for r in found.collect()} == {("X", d1, 40.0, None, None, None), ("X", d2, 50.0, d1, 40.0, 25.0), ("x", d2, 5.0, None, None, None)}


def test_labels_that_differ_in_form_have_one_name(spark):
    rows = [("202401", "Depósitos a plazo"), ("202402", "Depósitos a plazo"), ("202403", "DepÃ³sitos  a plazo"), ("202404", "DEPOSITOS A PLAZO"), ("202404", "Bonos €"), ("202404", None)]
    got = {r["label"]: tuple(r)[1:] for r in IN.instrument_dictionary(spark.createDataFrame(rows + rows, "period string, instrument string")).collect()}
    name = "Depósitos a plazo"
    assert got == {
        name: (name, 2, "202401", "202402"), "DepÃ³sitos  a plazo": (name, 1, "202403", "202403"),
        "DEPOSITOS A PLAZO": (name, 1, "202404", "202404"), "Bonos €": ("Bonos €", 1, "202404", "202404"),
    }


def test_reconciliation_of_both_portfolios(spark):
    aggregate = [("202401", "A", None, "MMUSD", "bonos", 10.0), ("202401", "A", None, "PCT", "bonos", 1.0), ("202401", "A", None, "MMUSD", None, 5.0), ("202402", "A", None, "MMUSD", "bonos", 1.0)]
    detailed = [("202401", "A", "X", "MMUSD", "Bonos", 4.0), ("202401", "A", "Y", "MMUSD", "Bonos", 5.5), ("202401", "A", "TOTAL", "MMUSD", "Bonos", 9.5), ("202401", "Q", "X", "MMUSD", "Bonos", 1.0)]
    names = spark.createDataFrame([("bonos", "Bonos"), ("Bonos", "Bonos")], "label string, name string")
    found = IN.portfolio_reconciliation(spark.createDataFrame(aggregate, PANEL), spark.createDataFrame(detailed, PANEL), spark.createDataFrame([("A",)], "fund string"), names)
    assert {tuple(r) for r in found.collect()} == {("202401", "A", "Bonos", 10.0, 9.5, 9.5, 0.5), ("202401", "A", None, 5.0, None, None, None)}


def test_stored_panel_files_against_their_pages(spark):
    head = b"PERIODO,FONDO,AFP,METRICA,TipoInstrumento,valor\n"
    # Made-up files: one with a repeat, a changed and a missing cell; an error page; another fund's name.
    files = [("/a/cartera_A_202401_long.csv", head + b"202401,A, norte ,PCT,x,1\n202401,A,NORTE,PCT,x,2\n202401,A,NORTE,PCT,y,\n202401,A,SUR,PCT,x,7\n"), ("/a/cartera_TOTAL_202401_long.csv", b"<html>"), ("/a/cartera_Z_202401_long.csv", head)]
    panel = [("202401", "A", 2, 1, "NORTE", "PCT", "x", 1.0), ("202401", "A", 3, 1, "NORTE", "PCT", "x", 3.0), ("202401", "A", 4, 1, "NORTE", "PCT", "y", 4.0)]
    found = stored_panel_check(
        spark.createDataFrame(files, "path string, content binary"),
        spark.createDataFrame(panel, "period string, fund string, row_idx int, col_idx int, manager string, metric string, instrument string, value double"),
        spark.createDataFrame([("A",)], "fund string"),
    )
    assert {tuple(r) for r in found.select("fund", "equal", "changed", "only_file", "only_page").collect()} == {("A", 1, 1, 1, 1), ("TOTAL", 0, 0, 0, 0)}
