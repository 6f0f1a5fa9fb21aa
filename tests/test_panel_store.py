"""The panel store: merges in any order give the batch panel; stale rows go away."""

from __future__ import annotations

import datetime as dt
import os

from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.plans.panel_store import merge_payloads, read_panel
from regstats.sources.files import list_files
from tests.fixtures import payload, payloads_df, table_page

# An invented page whose only table has its two header rows and no data.
HEADERS_ONLY = (
    "<html><body><h3>Cuadro N&ordm; 1: Cartera agregada</h3><table>"
    "<tr><th rowspan=2>Tipo</th><th colspan=2>A</th></tr><tr><th>MMUS$</th><th>%Fondo</th></tr>"
    "</table><p>" + "x" * 500 + "</p></body></html>"
).encode()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_later_empty_table_replaces_earlier_rows(spark, scratch):
    t0 = dt.datetime(2020, 2, 1)
    old = payloads_df(spark, [payload("old", fetched_at=t0, content=table_page())])
    new = payloads_df(spark, [payload("new", fetched_at=t0 + dt.timedelta(days=30), content=HEADERS_ONLY)])
    root = os.path.join(scratch, "store")
    merge_payloads(spark, old, root)
    assert read_panel(spark, root).count() == 8
    merge_payloads(spark, new, root)
    assert read_panel(spark, root).count() == 0


def test_merge_order_does_not_matter(spark, scratch):
    t0 = dt.datetime(2020, 2, 1)
    rows = [
        payload("a1", link_idx=1, fetched_at=t0, content=table_page()),
        payload("a2", link_idx=1, attempt=2, fetched_at=t0 + dt.timedelta(hours=1), content=table_page().replace(b"4.471,70", b"5,5")),
        payload("b1", link_idx=2, period="202002", fetched_at=t0, content=table_page()),
        payload("b1", link_idx=2, period="202002", fetched_at=t0, content=table_page()),
    ]
    batch = _rows(P.long_panel(TB.chosen_grids(payloads_df(spark, rows), ("carteras_agregadas",))).select(*P.PANEL_COLUMNS))
    root = os.path.join(scratch, "store")
    for part in ([rows[1], rows[3]], [rows[0]], [rows[2]], [rows[1]]):
        merge_payloads(spark, payloads_df(spark, part), root)
    assert _rows(read_panel(spark, root)) == batch


def test_page_that_moves_withdraws_its_old_rows(spark, scratch):
    t0 = dt.datetime(2020, 2, 1)
    address, other = "https://site.example/a", "https://site.example/b"
    rows = [
        payload("first", url=address, link_idx=2, fetched_at=t0, content=table_page()),
        payload("lower", url=other, link_idx=1, fetched_at=t0, content=table_page().replace(b"12,5", b"13,5")),
        payload("moved", url=address, link_idx=2, period="202003", fetched_at=t0 + dt.timedelta(days=60), content=table_page()),
    ]
    root = os.path.join(scratch, "store")
    shown = []
    for row in rows:
        merge_payloads(spark, payloads_df(spark, [row]), root)
        shown.append({(r["period"], r["value"]) for r in read_panel(spark, root).where("agent = 'A' AND metric = 'PCT' AND value > 0").collect()})
    assert shown == [{("202001", 12.5)}, {("202001", 12.5)}, {("202001", 13.5), ("202003", 12.5)}]


def test_merges_leave_stored_files_alone(spark, scratch):
    root = os.path.join(scratch, "store")
    first = payloads_df(spark, [payload("a", content=table_page())])
    assert merge_payloads(spark, first, root) == 1
    before = {(r["path"], r["modified_at"]) for r in list_files(spark, root).collect()}
    assert merge_payloads(spark, first, root) == 0
    assert merge_payloads(spark, payloads_df(spark, [payload("b", period="202002", content=table_page())]), root) == 1
    after = {(r["path"], r["modified_at"]) for r in list_files(spark, root).collect()}
    assert before < after and read_panel(spark, root).count() == 16
