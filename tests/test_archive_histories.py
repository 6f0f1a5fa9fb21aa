"""Revisions, fund pages, prices and balance forms against a recomputation row by row."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from regstats import queries as Q
from regstats.operators import members as M
from regstats.operators.fund_pages import UNUSED_LINKS, stored_manager_panel
from regstats.operators.revisions import value_revisions
from regstats.sources.htmlparse import first_table_grid, page_links, rewrite_number_tokens
from tests.compare import same_rows
from tests.fixtures import payload, payloads_df, table_page
from tests.test_brute_force import PLAIN, _cell_rule, _outcome, decoded_pages, load, validity

HTML_SETS = ("carteras_agregadas", "carteras_inversion", "eeff")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _latest(rows):
    return min(rows, key=lambda r: (-r["fetched_at"].timestamp(), r["attempt"], r["doc_id"]))


def _numbered_cells(grid):
    """Cells of a page by instrument, agent and metric, with the number of each repeat."""
    out, kept = {}, [row for row in grid[2:] if any(v is not None for v in row)]
    seen_rows = Counter()
    for row in kept:
        label = row[0].strip() if row[0] is not None else None
        seen_rows[label] += 1
        seen_columns = Counter()
        for c in range(1, len(row)):
            head = (grid[0][c], grid[1][c].replace("MMUS$", "MMUSD").replace("%Fondo", "PCT") if grid[1][c] is not None else None)
            seen_columns[head] += 1
            text = rewrite_number_tokens(row[c])
            text = text.strip() if text is not None else None
            out[(label, seen_rows[label], *head, seen_columns[head])] = float(text) if text is not None and PLAIN.match(text) else None
    return out


def test_value_revisions(spark, folder):
    rows = {r["doc_id"]: r for r in load(folder) if r["link_idx"] is not None and r["dataset"] in HTML_SETS}
    pages, by_url = decoded_pages(rows.values()), defaultdict(list)
    for r in rows.values():
        if validity(r, pages.get(r["doc_id"], (None,))[0]) is None:
            by_url[r["url"]].append(r)
    want = []
    for url, fetched in by_url.items():
        new = _latest(fetched)
        others = [r for r in fetched if r is not new]
        if others:
            old = min(others, key=lambda r: (r["fetched_at"], r["doc_id"]))
            a, b = (_numbered_cells(first_table_grid(pages[r["doc_id"]][0])) for r in (old, new))
            want += [(url, new["dataset"], new["period"], *k, a.get(k), b.get(k)) for k in a.keys() | b.keys() if a.get(k) != b.get(k)]
    ok, diff = same_rows([tuple(r) for r in Q.value_revisions(spark, folder).collect()], want)
    assert want and ok, diff


def test_value_revisions_of_repeated_rows(spark):
    page = table_page().decode().replace("Bonos", "Acciones").replace("-1.234,5", "7")
    changed = page.replace(">7<", ">8<").replace("20,0", "-")
    rows = [payload(d, fetched_at=dt.datetime(2020, 2, n), content=c.encode()) for n, (d, c) in enumerate((("a", page), ("b", "made up: cut off"), ("c", page), ("d", changed)), 1)]
    got = {(r["instrument"], r["row_no"], r["agent"], r["metric"], r["old_value"], r["new_value"]) for r in value_revisions(payloads_df(spark, rows + rows[:1])).collect()}
    assert got == {("Acciones", 2, "TOTAL", "MMUSD", 7.0, 8.0), ("Acciones", 1, "TOTAL", "PCT", 20.0, None)}
    assert value_revisions(payloads_df(spark, rows[:2])).count() == 0


def test_manager_panel_by_fund(spark, folder):
    rows = load(folder)
    pages, index = decoded_pages(rows), defaultdict(list)
    for r in rows:
        if r["dataset"] == "carteras_inversion" and r["link_idx"] is None and r["status"] == 200:
            index[r["period"]].append(r)
    funds = {f"fondo {r['fund']}".lower(): r["fund"] for r in pq.read_table(os.path.join(folder, "funds.parquet")).to_pylist()}
    funds["total de fondos"] = "TOTAL"
    responses = {r["doc_id"]: r for r in pq.read_table(os.path.join(folder, "fund_pages.parquet")).to_pylist()}
    texts, by_url = decoded_pages(responses.values()), defaultdict(list)
    for r in responses.values():
        if validity(r, texts.get(r["doc_id"], (None,))[0]) is None:
            by_url[r["url"]].append(r)
    want = []
    for period, fetched in index.items():
        page = min(fetched, key=lambda r: (-r["fetched_at"].timestamp(), r["doc_id"]))
        links = {}
        for _, href, url, _, _, label, _ in page_links(pages[page["doc_id"]][0], page["url"]) if page["doc_id"] in pages else []:
            fund = funds.get((label or "").lower())
            if fund and "genera_xsl" in href:
                links.setdefault(fund, url)
        for fund, url in links.items():
            if url in by_url:
                grid = first_table_grid(texts[_latest(by_url[url])["doc_id"]][0])
                for i, row in enumerate(grid[2:], 2):
                    for c in range(1, len(row)):
                        value = _cell_rule(row[c])
                        if value is not None:
                            manager, metric = f"{grid[0][c] or ''}_{grid[1][c] or ''}".rsplit("_", 1)
                            metric = metric.replace("MMUS$", "MMUSD").replace("%Fondo", "PCT")
                            want.append((period, fund, i, c, manager.strip().upper(), metric, row[0].strip() if row[0] is not None else None, value))
    ok, diff = same_rows([tuple(r) for r in Q.manager_panel_by_fund(spark, folder).collect()], want)
    assert want and ok, diff


def test_funds_that_share_a_page_each_get_its_rows(spark, scratch):
    def row(label, page):
        return f"<tr><td>1</td><td>{label}</td><td><a href='/x/genera_xsl2xls.php?f={page}'>x</a></td></tr>"

    # An invented index page: two funds with one page, one whose page is missing.
    text = f"<table>{row('Fondo A', 1)}{row('FONDO B', 1)}{row('Fondo C', 2)}{row('Total de Fondos', 3)}</table>"
    landed = payloads_df(spark, [payload("index", dataset="carteras_inversion", link_idx=None, url="https://site.example/i", content=text.encode())])
    pages = [(f"p{n}", "202001", f"https://site.example/x/genera_xsl2xls.php?f={n}", 1, status, "text/html", None, dt.datetime(2020, 1, 1), table_page()) for n, status in ((1, 200), (3, 500))]
    kind = "doc_id string, period string, url string, attempt int, status int, content_type string, charset string, fetched_at timestamp_ntz, content binary"
    funds = spark.createDataFrame([("A",), ("B",), ("C",)], "fund string")
    path = os.path.join(scratch, "panel")
    panel = stored_manager_panel(landed, spark.createDataFrame(pages, kind), funds, path)
    assert Counter(r["fund"] for r in panel.collect()) == {"A": 6, "B": 6}
    unused = spark.read.parquet(os.path.join(path, UNUSED_LINKS)).collect()
    assert {(r["fund"], r["reason"]) for r in unused} == {("C", "missing"), ("TOTAL", "status")}


def _stored_members(folder, dataset):
    """Members of each period's latest readable archive."""
    best = {}
    for r in load(folder):
        if r["dataset"] == dataset and _outcome(r) == "ok":
            try:
                with zipfile.ZipFile(io.BytesIO(r["content"])) as archive:
                    held = {i.filename: archive.read(i) for i in archive.infolist() if not i.is_dir() and not i.filename.startswith("/") and ".." not in i.filename}
            except Exception:  # truncated or no archive at all
                continue
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            if r["period"] not in best or key < best[r["period"]][0]:
                best[r["period"]] = (key, held)
    return [(period, name, data) for period, (_, held) in best.items() for name, data in held.items()]


def test_instrument_price_history(spark, folder):
    want = []
    for period, name, data in _stored_members(folder, "precios_if"):
        lines = data.decode("latin-1").replace("\r\n", "\n").split("\n")
        for n, line in enumerate(lines, 1):
            f = [x.strip() or None for x in line.split(";")]
            if n == 1 or lines[0] != M.PRICE_HEADER or len(f) != 5 or not f[0]:
                continue
            try:
                day = dt.datetime.strptime(f[4] or "", "%d/%m/%Y").date()
            except ValueError:
                continue
            want.append((period, name, n, f[0], f[1], day, _cell_rule(f[2]), _cell_rule(f[3])))
    ok, diff = same_rows([tuple(r) for r in Q.instrument_price_history(spark, folder).collect()], want)
    assert want and ok, diff


def test_bad_price_lines_are_set_apart(spark, scratch):
    # made-up lines: too few fields, no instrument, no such day
    text = f"{M.PRICE_HEADER}\r\n A ;;1.234,5;-;02/01/2024\nB;RF;1;2\n ;RF;1;2;02/01/2024\r\n\nC;RF;1;2;31/02/2024\nD;RF;1;2;2/1/2024"
    members = spark.createDataFrame([("20240102", "p", text.encode()), ("20240102", "readme", b"A;B;1;2;02/01/2024")], "period string, member string, data binary")
    assert [tuple(r) for r in M.stored_prices(members, scratch).collect()] == [("20240102", "p", 2, "A", None, dt.date(2024, 1, 2), 1234.5, None)]
    assert {(r["line_no"], r["reason"]) for r in M.rejected_lines(spark, scratch).collect()} == {(3, "fields"), (4, "no_instrument"), (6, "no_date"), (7, "no_date")}


def test_balance_growth(spark, folder):
    groups = defaultdict(list)
    for period, _, data in _stored_members(folder, "balance_d1"):
        lines = data.decode().replace("\r\n", "\n").split("\n")
        for f in (line.split(";") for line in lines[1:] if lines[0] == M.BALANCE_HEADER):
            if len(f) == 5:
                groups[(period, f[1].strip().upper() or None, f[2].strip().upper() or None)].append(_cell_rule(f[4]))
    totals = {k: sum(x for x in v if x is not None) if any(x is not None for x in v) else None for k, v in groups.items()}
    want = []
    for (period, manager, fund), total in totals.items():
        prior = totals.get((str(int(period) - 100), manager, fund))
        growth = 100 * (total / prior - 1) if prior is not None and prior > 0 and total is not None else None
        want.append((period, manager, fund, len(groups[(period, manager, fund)]), total, prior, growth))
    ok, diff = same_rows([tuple(r) for r in Q.balance_growth(spark, folder).collect()], want)
    assert want and ok, diff


def test_balance_growth_matches_by_month(spark):
    rows = [("202301", "100"), ("202401", "150"), ("202402", "1"), ("2024", "5"), ("202501", "x")]
    members = [(p, "m.csv", f"{M.BALANCE_HEADER}\n1; norte ;a;9;{amount}\n1;norte;A;9;".encode()) for p, amount in rows]
    got = {r["period"]: tuple(r)[1:] for r in M.balance_growth(spark.createDataFrame(members, "period string, member string, data binary")).collect()}
    assert got["202401"] == ("NORTE", "A", 2, 150.0, 100.0, 50.0)
    assert got["202501"][2:] == (2, None, 150.0, None) and got["202402"][4] is None and got["2024"][4] is None
