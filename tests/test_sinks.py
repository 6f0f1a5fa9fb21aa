"""Writers: a rerun replaces only its partitions; CSV and catalog text read back unchanged."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import warnings
import zipfile

from pyspark.sql import functions as F
from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.operators.sinks import (
    export_fund_panel,
    member_digests,
    read_fund_panel,
    read_written_catalog,
    table_csv_text,
    write_catalog,
    write_latest_members,
    write_panel,
    write_table_csvs,
)
from regstats.sources.csv_tables import read_panel_files, read_table_csvs
from regstats.functions.numbers import plain_decimal
from tests.fixtures import payload, payloads_df, table_page

PANEL_SCHEMA = "dataset string, period string, table_name string, row_idx int, col_idx int, agent string, metric string, instrument string, value double"


def test_panel_rerun_replaces_only_its_periods(spark, scratch):
    path = os.path.join(scratch, "panel")
    first = spark.createDataFrame(
        [("d", "202001", "t", 2, 1, "A", "PCT", "x", 1.0), ("d", "202002", "t", 2, 1, "A", "PCT", "x", 2.0)],
        PANEL_SCHEMA,
    )
    write_panel(first, path)
    rerun = spark.createDataFrame([("d", "202001", "t", 2, 1, "A", "PCT", "x", 9.0)], PANEL_SCHEMA)
    write_panel(rerun, path)
    got = {(r["period"], r["value"]) for r in spark.read.schema(PANEL_SCHEMA).parquet(path).collect()}
    assert got == {("202001", 9.0), ("202002", 2.0)}


def test_table_csv_has_bom_two_headers_and_plain_numbers(spark):
    grids = TB.chosen_grids(payloads_df(spark, [payload("p", content=table_page())]))
    text = table_csv_text(grids).first()["value"]
    assert text.startswith("\ufeff")
    rows = list(csv.reader(io.StringIO(text[1:])))
    assert rows[0] == ["Tipo", "A", "A", "TOTAL", "TOTAL"]
    assert rows[1] == ["Tipo", "MMUS$", "%Fondo", "MMUS$", "%Fondo"]
    assert rows[2] == ["Acciones", "4471.70", "12.5", "12345", "20.0"]
    assert rows[3] == ["Bonos", "", "", "-1234.5", "0.1"]


def test_table_csv_round_trip(spark, scratch):
    # invented page whose decimals have three digits, which the token rule would misread
    page = table_page().replace(b"12,5", b"0,125")
    grids = TB.chosen_grids(payloads_df(spark, [payload("p", content=page)]))
    path = os.path.join(scratch, "csv")
    write_table_csvs(grids, path)
    back = P.long_panel(read_table_csvs(spark, path), plain_decimal).drop("dataset")
    want = P.long_panel(grids).drop("dataset")
    key = ["period", "table_name", "row_idx", "col_idx"]
    assert sorted(map(tuple, back.orderBy(*key).collect())) == sorted(map(tuple, want.orderBy(*key).collect()))
    assert back.filter(F.col("value") == 0.125).count() == 1


def test_panel_csv_round_trip(spark, scratch):
    from regstats.sources.listing import read_panel_csv

    path = os.path.join(scratch, "panel_csv")
    rows = [("d", "202001", "t, with comma", 2, 1, "A", "PCT", 'say "x"', 1.5), ("d", "202002", "t", 3, 2, "B", "MMUSD", None, None)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    write_panel(panel, path, fmt="csv")
    back = read_panel_csv(spark, path).select(*panel.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_fund_panel_export_keeps_every_text(spark, scratch):
    path = os.path.join(scratch, "export")
    schema = "period string, instrument string, fund string, metric string, value double"
    odd = [' a, "b"\nc ', "", None, "ñ", "ñ"]
    rows = [("202401", text, "A", "PCT", 0.1 + i) for i, text in enumerate(odd)] + [("202402", "x", "B", "MMUSD", 12345678.9)]
    export_fund_panel(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, read_fund_panel(spark, path).collect()), key=str) == sorted(rows, key=str)
    export_fund_panel(spark.createDataFrame([("202402", "y", "B", "PCT", 1.0)], schema), path)
    assert read_fund_panel(spark, path).filter("period = '202402'").collect() == [("202402", "y", "B", "PCT", 1.0)]
    assert read_fund_panel(spark, path).count() == 6


def test_catalog_files_read_back(spark, scratch):
    path = os.path.join(scratch, "catalog_files")
    write_catalog(spark.createDataFrame([("eeff", '["a","ñ"]')], "dataset string, json string"), path)
    assert read_written_catalog(spark, path).collect() == [("eeff", ["a", "ñ"], '["a","ñ"]')]
    none = os.path.join(scratch, "no_catalog_files")
    write_catalog(spark.createDataFrame([], "dataset string, json string"), none)
    assert read_written_catalog(spark, none).collect() == []


def _zip(*members) -> bytes:
    out = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(out, "w") as archive:
        warnings.simplefilter("ignore")  # a repeated name is meant
        for name, data in members:
            archive.writestr(name, data)
    return out.getvalue()


def test_latest_readable_archive_is_stored(spark, scratch):
    def row(doc_id, hour, content, period="20240102"):
        return payload(
            doc_id, dataset="precios_if", period=period, link_idx=None, content=content,
            content_type="application/zip", fetched_at=dt.datetime(2024, 1, 2, hour),
        )

    path = os.path.join(scratch, "members")
    landed = [
        row("a", 1, _zip(("old.txt", b"1"))),
        row("b", 2, _zip(("new.txt", b"first"), ("new.txt", b"last"), ("../out", b"x"))),
        row("c", 3, b"PK not an archive"),  # made up: cut off while fetching
        row("d", 1, _zip(("other.txt", b"")), "20240103"),
    ]
    got = {(r["period"], r["member"], r["doc_id"], r["size"]) for r in member_digests(write_latest_members(payloads_df(spark, landed), path)).collect()}
    assert got == {("20240102", "new.txt", "b", 4), ("20240103", "other.txt", "d", 0)}
    again = member_digests(write_latest_members(payloads_df(spark, [row("e", 5, _zip(("x", b"12")))]), path))
    assert {(r["period"], r["member"], r["size"]) for r in again.collect()} == {("20240102", "x", 2), ("20240103", "other.txt", 0)}


def test_latest_archive_without_members_clears_its_period(spark, scratch):
    def stored(*rows):
        landed = [payload(i, dataset="balance_d1", period=p, link_idx=None, content=c, content_type="application/zip", fetched_at=dt.datetime(2024, 1, h)) for i, p, h, c in rows]
        return {(r["period"], r["member"]) for r in write_latest_members(payloads_df(spark, landed), os.path.join(scratch, "m")).collect()}

    full, empty = _zip(("a.csv", b"1")), _zip()
    assert stored(("a", "202401", 1, full), ("b", "202401", 2, empty), ("c", "202402", 1, full), ("d", "202403", 1, full)) == {("202402", "a.csv"), ("202403", "a.csv")}
    assert stored(("e", "202402", 3, empty), ("f", "202403", 3, b"made up: no archive")) == {("202403", "a.csv")}


def test_covered_month_without_rows_is_emptied(spark, scratch):
    path, schema = os.path.join(scratch, "months"), "period string, instrument string, fund string, metric string, value double"
    rows = [(month, "x", "A", "PCT", 1.0) for month in ("202401", "202402", "2024/3")]
    export_fund_panel(spark.createDataFrame(rows, schema), path)
    covered = spark.createDataFrame([("202401",), ("2024/3",), ("202404",)], "period string")
    export_fund_panel(spark.createDataFrame(rows[:1], schema), path, covered)
    assert {r["period"] for r in read_fund_panel(spark, path).collect()} == {"202401", "202402"}
    panel = os.path.join(scratch, "panel")
    for months in (rows, []):
        write_panel(spark.createDataFrame(months, schema), panel, covered=covered)
    assert [r["period"] for r in spark.read.schema(schema).parquet(panel).collect()] == ["202402"]


def test_holdings_growth_matches_repeats_in_order(spark):
    rows = [
        ("d", "202312", "t", 2, 1, "A", "PCT", "x", 10.0),
        ("d", "202312", "t", 5, 1, "A", "PCT", "x", 0.0),
        ("d", "202412", "t", 3, 1, "A", "PCT", "x", 15.0),
        ("d", "202412", "t", 4, 1, "A", "PCT", "x", 1.0),
        ("d", "202412", "t", 4, 2, None, "PCT", "x", 1.0),
        ("d", "2024", "t", 4, 1, "A", "PCT", "x", 1.0),
    ]
    found = P.holdings_growth(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()
    got = {(r["period"], r["row_idx"], r["col_idx"]): (r["prior"], r["growth_pct"]) for r in found}
    assert len(found) == 6 and got[("202412", 3, 1)] == (10.0, 50.0) and got[("202412", 4, 1)] == (0.0, None)
    assert got[("202412", 4, 2)] == got[("2024", 4, 1)] == got[("202312", 2, 1)] == (None, None)


def test_stored_panel_files_are_combined(spark):
    files = [
        ("a", '\ufeffvalor,PERIODO,TipoInstrumento\r\n1.2e-05,202401,"x, ""y""\nz"\r\n\r\n"1,5",202401,\r\n'.encode()),
        ("b", b"PERIODO,FONDO,AFP,METRICA,TipoInstrumento,valor\n202402,A,UNO,PCT, t ,7\n202402,A"),
        ("empty", b""),
        ("page", b"<html>made up: a saved error page</html>"),
    ]
    got = sorted(map(tuple, read_panel_files(spark.createDataFrame(files, "path string, content binary")).collect()), key=str)
    assert got == [
        ("a", 1, "202401", None, None, None, 'x, "y"\nz', 1.2e-05),
        ("a", 2, "202401", None, None, None, None, None),
        ("b", 1, "202402", "A", "UNO", "PCT", " t ", 7.0),
        ("b", 2, "202402", "A", None, None, None, None),
        ("empty", *[None] * 7),
        ("page", *[None] * 7),
    ]
