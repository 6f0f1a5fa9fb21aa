"""Decoding, validity, attempt choice, titles, table names and the panel of one page."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F
from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.sources.pages import decoded
from tests.fixtures import payload, payloads_df, table_page


def test_decoding_rules(spark):
    # invented bytes: the same word in UTF-8 and Latin-1, windows-1252 quotes, mojibake
    rows = [
        payload("u", link_idx=None, content=b"\xc3\x93N"),
        payload("l", link_idx=None, content=b"\xd3N"),
        payload("w", link_idx=None, charset="Windows-1252", content=b"\x93hi\x94"),
        payload("c", link_idx=None, content="1Â 2 &nbsp;".encode("utf-8")),
        payload("b", link_idx=None, content_type="application/zip", content=b"PK"),
    ]
    got = {r["doc_id"]: (r["encoding"], r["html"]) for r in decoded(payloads_df(spark, rows)).collect()}
    assert got["u"] == ("utf-8", "ÓN")
    assert got["l"] == ("latin-1", "ÓN")
    assert got["w"] == ("declared", "“hi”")
    assert got["c"] == ("utf-8", "1 2 &nbsp;")
    assert "b" not in got


def test_validity_and_first_valid_attempt(spark):
    t0 = dt.datetime(2020, 2, 1)
    rows = [
        payload("e1", attempt=1, status=500, fetched_at=t0, content=b"error"),
        payload("e2", attempt=2, fetched_at=t0 + dt.timedelta(minutes=1), content=b"<table><tr>short"),
        payload("ok", attempt=3, fetched_at=t0 + dt.timedelta(minutes=2), content=table_page()),
        payload("ok", attempt=3, fetched_at=t0 + dt.timedelta(minutes=2), content=table_page()),
        payload("nt", link_idx=2, content=b"<p>" + b"y" * 600 + b"</p>"),
    ]
    p = payloads_df(spark, rows)
    v = {r["doc_id"]: (r["valid"], r["reason"]) for r in TB.page_validity(p).collect()}
    assert v == {"e1": (False, "status"), "e2": (False, "short"), "ok": (True, None), "nt": (False, "no_table")}
    first = TB.first_valid_attempt(TB.page_checks(p)).collect()
    assert [(r["doc_id"], r["attempt"]) for r in first] == [("ok", 3)]


def test_exact_length_limit(spark):
    body = "<table><tr><td>a</td></tr></table>"
    rows = [
        payload("a", content=(body + "x" * (499 - len(body))).encode()),
        payload("b", link_idx=2, content=(body + "x" * (500 - len(body))).encode()),
    ]
    v = {r["doc_id"]: r["valid"] for r in TB.page_validity(payloads_df(spark, rows)).collect()}
    assert v == {"a": False, "b": True}


def test_title_fallback_and_collisions(spark):
    rows = [
        payload("p1", link_idx=7, content=table_page().replace(b"<h3>", b"<h1>").replace(b"</h3>", b"</h1>")),
        payload("p2", link_idx=3, content=table_page()),
        payload("p3", link_idx=4, content=table_page()),
    ]
    chosen = TB.choose_pages(payloads_df(spark, rows)).collect()
    by_name = {r["table_name"]: (r["doc_id"], r["collisions"]) for r in chosen}
    assert by_name["cuadro_07"] == ("p1", 1)
    assert by_name["cuadro_no_1_cartera_agregada"] == ("p3", 2)


def test_panel_of_one_page(spark):
    p = payloads_df(spark, [payload("p", content=table_page())])
    panel = P.long_panel(TB.chosen_grids(p)).select("instrument", "agent", "metric", "value").collect()
    got = sorted((r["instrument"], r["agent"], r["metric"], r["value"]) for r in panel)
    assert got == sorted(
        [
            ("Acciones", "A", "MMUSD", 4471.7),
            ("Acciones", "A", "PCT", 12.5),
            ("Acciones", "TOTAL", "MMUSD", 12345.0),
            ("Acciones", "TOTAL", "PCT", 20.0),
            ("Bonos", "A", "MMUSD", None),
            ("Bonos", "A", "PCT", None),
            ("Bonos", "TOTAL", "MMUSD", -1234.5),
            ("Bonos", "TOTAL", "PCT", 0.1),
        ],
        key=str,
    )
    dropped = P.long_panel(TB.chosen_grids(p)).filter(F.col("value").isNotNull()).count()
    assert dropped == 6
