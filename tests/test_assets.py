"""Asset sheets: header search, manager matching, the report and system growth."""

from __future__ import annotations

import datetime as dt

import pytest
from regstats.sources.sheets import asset_values, dedupe_headers

SHEETS = {
    "Fondo A": [
        ["Activos por administradora"],
        ["Fecha de actualización"],
        ["FECHA", "CAPITAL", "CAPITAL", "Habitat", "UNO", "SISTEMA"],
        ["2024-12-01", "60", "40", "200", "-", "320"],
        ["2025-12-01 00:00:00", "110", "-", "250", "30", "400"],
        ["2025-12-01", "999", "999", "999", "999", "999"],
    ],
    "FONDO_B": [
        ["FECHA", " CAPITAL ", "HABITAT", "SISTEMA"],
        ["2024-12-01", "50", "100", "180"],
        ["2025-12-01", "70", "80", "189"],
    ],
}


@pytest.fixture(scope="module")
def cells(spark):
    rows = []
    for sheet, grid in SHEETS.items():
        for r, row in enumerate(grid):
            for c, text in enumerate(row):
                rows.append(("activos_afp_1.xls", sheet, r, c, text))
    return spark.createDataFrame(rows, "workbook string, sheet string, row_idx int, col_idx int, text string")


@pytest.fixture(scope="module")
def managers(spark):
    rows = [(m, m.title(), dt.date(2002, 1, 1), None) for m in ("CAPITAL", "HABITAT", "UNO")]
    return spark.createDataFrame(rows, "manager string, display_name string, first_month date, last_month date")


def test_headers_made_unique(cells):
    got = {(r["sheet"], r["col_idx"]): r["header"] for r in dedupe_headers(cells).collect()}
    assert got[("Fondo A", 2)] == "CAPITAL_2" and got[("Fondo A", 3)] == "HABITAT"
    assert got[("FONDO_B", 1)] == "CAPITAL"
