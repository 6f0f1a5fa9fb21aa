"""Page jobs against a plain-Python recomputation over the same payload rows.

The brute-force side walks the rows one by one with dictionaries: decoding,
validity, the two page choices, table names, grids and panel rows. It shares only
the per-page readers (grid, heading, number-token rule) with the library,
so it checks the Spark side's decoding, choices, joins, filters and typing.
"""

from __future__ import annotations

import html as html_lib
import os
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from regstats import queries as Q
from regstats.sources.htmlparse import first_heading_text, first_table_grid, rewrite_number_tokens, page_links
from tests.compare import same_rows

PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _cp1252(b: bytes) -> str:
    out = []
    for x in b:
        if 0x80 <= x < 0xA0:
            try:
                out.append(bytes([x]).decode("cp1252"))
            except UnicodeDecodeError:
                out.append(chr(x))
        else:
            out.append(chr(x))
    return "".join(out)


def decode(content: bytes, charset):
    try:
        text, enc = content.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        cs = (charset or "").strip().lower()
        if cs == "windows-1252":
            text, enc = _cp1252(content), "declared"
        elif cs == "iso-8859-1":
            text, enc = content.decode("latin-1"), "declared"
        else:
            text, enc = content.decode("latin-1"), "latin-1"
    return text.replace("\u00c2", "").replace("\u00a0", " "), enc


def _text_type(ct) -> bool:
    return ct is None or ct.lower().startswith("text/")


def load(tables_dir: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, "payloads.parquet")).to_pylist()


def decoded_pages(rows):
    out = {}
    for r in rows:
        if r["content"] is not None and _text_type(r["content_type"]):
            out[r["doc_id"]] = decode(r["content"], r["charset"])
    return out


def validity(r, html):
    if r["status"] != 200:
        return "status"
    h = html or ""
    if len(h) < 500:
        return "short"
    low = h.lower()
    if "<table" not in low or "<tr" not in low:
        return "no_table"
    return None


def plain_table_name(title, link_idx):
    """The naming rule, character by character."""
    name = ""
    for char in unicodedata.normalize("NFKD", html_lib.unescape(title or "").strip()):
        if char == "_" or (char.isascii() and char.isspace()):
            name += "" if name.endswith("_") else "_"
        elif char == "-" or (char.isascii() and char.isalnum()):
            name += char.lower()
    return name[:180].strip("_") or f"cuadro_{link_idx:02d}"


def chosen_pages(rows, pages, datasets):
    best_by_url = {}
    for r in rows:
        if r["link_idx"] is None or r["dataset"] not in datasets:
            continue
        html = pages.get(r["doc_id"], (None, None))[0]
        if validity(r, html) is not None:
            continue
        key = (-r["fetched_at"].timestamp(), r["attempt"], r["doc_id"])
        cur = best_by_url.get(r["url"])
        if cur is None or key < cur[0]:
            best_by_url[r["url"]] = (key, r)
    by_name = {}
    links = defaultdict(set)
    for _, r in best_by_url.values():
        html = pages[r["doc_id"]][0]
        name = plain_table_name(first_heading_text(html, "h3"), r["link_idx"])
        k = (r["dataset"], r["period"], name)
        links[k].add(r["link_idx"])
        key = (-r["link_idx"], -r["fetched_at"].timestamp(), r["doc_id"])
        cur = by_name.get(k)
        if cur is None or key < cur[0]:
            by_name[k] = (key, r)
    return {k: (r, len(links[k])) for k, ((_, r)) in by_name.items()}


def panel_rows(rows, datasets):
    pages = decoded_pages(rows)
    out = []
    for (ds, period, name), (r, _) in chosen_pages(rows, pages, datasets).items():
        grid = first_table_grid(pages[r["doc_id"]][0])
        if len(grid) < 2:
            continue
        h0, h1 = grid[0], grid[1]
        for i, row in enumerate(grid[2:], start=2):
            if all(v is None for v in row):
                continue
            for c in range(1, len(row)):
                t = rewrite_number_tokens(row[c])
                t = t.strip() if t is not None else None
                value = float(t) if t is not None and PLAIN.match(t) else None
                metric = h1[c].replace("MMUS$", "MMUSD").replace("%Fondo", "PCT") if h1[c] is not None else None
                label = row[0].strip() if row[0] is not None else None
                out.append((ds, period, name, i, c, h0[c], metric, label, value))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_payloads(spark, folder):
    want = [(d, enc, html) for d, (html, enc) in decoded_pages(load(folder)).items()]
    got = [tuple(r) for r in Q.decode_payloads(spark, folder).select("doc_id", "encoding", "html").collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def test_filter_valid_pages(spark, folder):
    rows = load(folder)
    pages = decoded_pages(rows)
    want = {}
    for r in rows:
        if r["link_idx"] is None:
            continue
        reason = validity(r, pages.get(r["doc_id"], (None, None))[0])
        want[r["doc_id"]] = (r["doc_id"], reason is None, reason)
    got = [tuple(r) for r in Q.filter_valid_pages(spark, folder).collect()]
    ok, diff = same_rows(got, list(want.values()))
    assert ok, diff


def test_chosen_table_pages(spark, folder):
    rows = load(folder)
    pages = decoded_pages(rows)
    want = [
        (k[0], k[1], k[2], r["doc_id"], r["link_idx"], n)
        for k, (r, n) in chosen_pages(rows, pages, ("carteras_agregadas", "carteras_inversion", "eeff")).items()
    ]
    got = [tuple(r) for r in Q.chosen_table_pages(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


@pytest.mark.parametrize("query,dataset", [(Q.portfolio_panel, "carteras_agregadas"), (Q.statement_panel, "eeff")])
def test_panels(spark, folder, query, dataset):
    want = panel_rows(load(folder), (dataset,))
    got = [tuple(r) for r in query(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def test_count_published(spark, folder):
    rows = load(folder)
    markers = {
        "carteras_agregadas": lambda h: "genera_xsl_v2.0.php" in h,
        "carteras_inversion": lambda h: "genera_desagregada_xsl_v2.0.php" in h,
        "eeff": lambda h: "loadCuadroFecuFondo.php" in h and "tipo=html" in h,
    }
    latest = {}
    for r in rows:
        if r["link_idx"] is None and r["status"] == 200 and r["dataset"] in markers:
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            k = (r["dataset"], r["period"])
            if k not in latest or key < latest[k][0]:
                latest[k] = (key, r)
    want = []
    for (ds, period), (_, r) in latest.items():
        n = 0
        if r["content"] is not None and _text_type(r["content_type"]):
            html = decode(r["content"], r["charset"])[0]
            n = sum(1 for link in page_links(html, r["url"]) if markers[ds](link[1]))
        want.append((ds, period, n))
    got = [tuple(r) for r in Q.count_published(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def _outcome(r) -> str:
    s = r["status"]
    if s is None or (s != 200 and s != 404):
        return "failed"
    if s == 404:
        return "absent"
    if r["dataset"] == "balance_d1" and "zip" not in (r["content_type"] or "").lower():
        return "wrong_type"
    if r["content"] is None:
        return "failed"
    return "ok"


def _bad_zip(content) -> bool:
    import io
    import zipfile

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.is_dir() and not (info.filename.startswith("/") or ".." in info.filename):
                    zf.read(info)
        return False
    except Exception:
        return True


def test_quarantine_report(spark, folder):
    rows = load(folder)
    pages = decoded_pages(rows)
    html_sets = ("carteras_agregadas", "carteras_inversion", "eeff")
    chosen = {r["doc_id"] for r, _ in chosen_pages(rows, pages, html_sets).values()}
    latest_export = {}
    for r in rows:
        if r["dataset"] == "valores_cuota" and r["status"] == 200:
            m = re.search(r"[?&]fondo=([^&#]*)", r["url"] or "")
            k = (r["period"], m.group(1) if m else None)
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            if k not in latest_export or key < latest_export[k][0]:
                latest_export[k] = (key, r["doc_id"])
    kept_exports = {d for _, d in latest_export.values()}
    want = {}
    for r in rows:
        if r["dataset"] in html_sets and r["link_idx"] is None:
            continue
        o = _outcome(r)
        reason = None
        if o != "ok":
            reason = o
        elif r["dataset"] in html_sets:
            if validity(r, pages.get(r["doc_id"], (None, None))[0]) is not None:
                reason = "invalid_page"
            elif r["doc_id"] not in chosen:
                reason = "superseded"
        elif r["dataset"] in ("precios_if", "balance_d1"):
            if _bad_zip(r["content"]):
                reason = "bad_zip"
        elif r["dataset"] == "valores_cuota" and r["doc_id"] not in kept_exports:
            reason = "superseded"
        if reason is not None:
            want[r["doc_id"]] = (r["doc_id"], r["dataset"], r["period"], reason)
    got = [tuple(r) for r in Q.quarantine_report(spark, folder).collect()]
    ok, diff = same_rows(got, list(want.values()))
    assert ok, diff


def test_balance_form_ingest(spark, folder):
    plan = Q.partition_plan(spark, folder).filter("valid and dataset = 'balance_d1'").select("period").distinct()
    months = [r[0] for r in plan.collect()]
    rows = load(folder)
    latest = {}
    for r in rows:
        if r["dataset"] == "balance_d1":
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            if r["period"] not in latest or key < latest[r["period"]][0]:
                latest[r["period"]] = (key, r)
    want = []
    for m in months:
        if m not in latest:
            want.append((m, "missing", 0))
            continue
        r = latest[m][1]
        o = _outcome(r)
        members = 0
        if r["status"] == 200 and r["content"] is not None and not _bad_zip(r["content"]):
            import io
            import zipfile

            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                members = sum(
                    1 for i in zf.infolist() if not i.is_dir() and not (i.filename.startswith("/") or ".." in i.filename)
                )
        if o == "ok" and _bad_zip(r["content"]):
            o = "parse_failed"
        want.append((m, o, members))
    got = [tuple(r) for r in Q.balance_d1_ingest(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def _table_link(ds, href, title, pane):
    if ds == "carteras_agregadas":
        return title == "Html" and "genera_xsl_v2.0.php" in href
    if ds == "carteras_inversion":
        return title == "Html" and "genera_desagregada_xsl_v2.0.php" in href
    if ds == "eeff":
        return (pane or "").startswith("idu_") and "loadCuadroFecuFondo.php" in href and "tipo=html" in href
    return False


def test_ingest_coverage(spark, folder):
    rows = load(folder)
    pages = decoded_pages(rows)
    html_sets = ("carteras_agregadas", "carteras_inversion", "eeff")
    plan = Q.partition_plan(spark, folder).filter("valid and dataset in ('precios_if', 'balance_d1')")
    items = {(r["dataset"], r["period"], 0) for r in plan.collect()}
    seen_index = set()
    for r in rows:
        if r["link_idx"] is None and r["status"] == 200 and r["dataset"] in html_sets and r["doc_id"] in pages:
            if r["doc_id"] in seen_index:
                continue
            seen_index.add(r["doc_id"])
            rank, place = 0, {}
            for link in page_links(pages[r["doc_id"]][0], r["url"]):
                if _table_link(r["dataset"], link[1], link[3], link[4]):
                    rank += 1
                    items.add((r["dataset"], r["period"], place.setdefault(link[2], rank)))
    latest = {}
    for r in rows:
        k = (r["dataset"], r["period"], r["link_idx"] or 0)
        key = (-r["fetched_at"].timestamp(), r["doc_id"])
        if k not in latest or key < latest[k][0]:
            latest[k] = (key, r)
    counts = defaultdict(lambda: defaultdict(int))
    for k in items:
        o = "missing"
        if k in latest:
            r = latest[k][1]
            o = _outcome(r)
            if o == "ok":
                if r["dataset"] in html_sets and r["link_idx"] is not None:
                    if validity(r, pages.get(r["doc_id"], (None, None))[0]) is not None:
                        o = "parse_failed"
                elif r["dataset"] in ("precios_if", "balance_d1") and _bad_zip(r["content"]):
                    o = "parse_failed"
        counts[(k[0], k[1])][o] += 1
    names = ("ok", "absent", "failed", "wrong_type", "parse_failed", "missing")
    want = [(ds, p, sum(c.values()), *[c[n] for n in names]) for (ds, p), c in counts.items()]
    got = [tuple(r) for r in Q.ingest_coverage(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def _cell_rule(text):
    if text is None:
        return None
    t = text.strip().replace(".", "").replace(",", ".")
    return float(t) if PLAIN.match(t) else None


def _chosen_grids(rows, dataset):
    pages = decoded_pages(rows)
    for (ds, period, name), (r, _) in chosen_pages(rows, pages, (dataset,)).items():
        yield period, name, r["doc_id"], first_table_grid(pages[r["doc_id"]][0])


def test_manager_panel(spark, folder):
    want = []
    for period, name, _, grid in _chosen_grids(load(folder), "carteras_inversion"):
        if len(grid) < 2:
            continue
        for i, row in enumerate(grid[2:], start=2):
            if all(v is None for v in row):
                continue
            for c in range(1, len(row)):
                value = _cell_rule(row[c])
                if value is None:
                    continue
                joined = f"{grid[0][c] or ''}_{grid[1][c] or ''}"
                manager, metric = joined.rsplit("_", 1)
                metric = metric.replace("MMUS$", "MMUSD").replace("%Fondo", "PCT")
                label = row[0].strip() if row[0] is not None else None
                want.append((period, name, i, c, manager.strip().upper(), metric, label, value))
    got = [tuple(r) for r in Q.manager_panel(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def test_positional_panel(spark, folder):
    agents = ("A", "B", "C", "D", "E", "TOTAL")
    want = []
    for period, _, doc_id, grid in _chosen_grids(load(folder), "carteras_agregadas"):
        kept = [(i, row) for i, row in enumerate(grid) if any(v is not None for v in row)]
        for new_i, (i, row) in enumerate(kept):
            if new_i < 2:
                continue
            for c in range(1, len(row)):
                value = _cell_rule(row[c])
                if value is None:
                    continue
                fund = agents[((c - 1) // 2) % len(agents)]
                metric = "MMUSD" if (c - 1) % 2 == 0 else "PCT"
                want.append((period, doc_id, i, c, row[0], fund, metric, value))
    got = [tuple(r) for r in Q.positional_to_long(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def _index_links(rows, datasets):
    pages = decoded_pages(rows)
    seen = set()
    for r in rows:
        if (
            r["link_idx"] is None
            and r["status"] == 200
            and r["dataset"] in datasets
            and r["doc_id"] in pages
            and r["doc_id"] not in seen
        ):
            seen.add(r["doc_id"])
            yield r, page_links(pages[r["doc_id"]][0], r["url"])


def test_first_links(spark, folder):
    rows = load(folder)
    funds = [r["fund"] for r in pq.read_table(os.path.join(folder, "funds.parquet")).to_pylist()]
    html_sets = ("carteras_agregadas", "carteras_inversion", "eeff")
    by_fund, by_title, by_context = [], [], []
    for r, links in _index_links(rows, html_sets):
        titled = [l for l in links if l[3] == "Html"]
        if titled:
            by_title.append((r["doc_id"], titled[0][0], titled[0][2]))
        if r["dataset"] == "carteras_agregadas":
            ctx = [l for l in titled if "genera_xsl_v2.0.php" in l[1] and l[6] is not None and "Diversificación" in l[6]]
            if ctx:
                by_context.append((r["doc_id"], ctx[0][0], ctx[0][2]))
        if r["dataset"] in ("carteras_agregadas", "carteras_inversion"):
            for f in funds:
                m = [l for l in links if l[5] is not None and l[5].lower() == f"fondo {f}".lower() and "genera_xsl" in l[1]]
                if m:
                    by_fund.append((r["doc_id"], f, m[0][0], m[0][2]))
    for query, want in ((Q.first_matching_link, by_fund), (Q.first_table_link, by_title), (Q.first_link_by_context, by_context)):
        got = [tuple(x) for x in query(spark, folder).collect()]
        ok, diff = same_rows(got, want)
        assert ok, f"{query.__name__}: {diff}"


def test_script_links(spark, folder):
    from urllib.parse import urljoin

    pattern = re.compile(r"document\.location\.href='([^']*\.xls)'")
    want = []
    for r, _ in _index_links(load(folder), ("carteras_agregadas", "carteras_inversion", "eeff")):
        html = decode(r["content"], r["charset"])[0]
        for pos, m in enumerate(pattern.finditer(html), start=1):
            target = m.group(1)
            want.append((r["doc_id"], pos, urljoin(r["url"], target), target.rsplit("/", 1)[-1]))
    got = [tuple(x) for x in Q.extract_script_links(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def _members(content):
    import hashlib
    import io
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        out = []
        for info in zf.infolist():
            if info.is_dir() or info.filename.startswith("/") or ".." in info.filename:
                continue
            data = zf.read(info)
            out.append((info.filename, len(data), hashlib.sha256(data).hexdigest()))
        return out


def test_unzip_members(spark, folder):
    want = {}
    for r in load(folder):
        if r["dataset"] in ("precios_if", "balance_d1") and r["status"] == 200 and r["content"] is not None:
            if r["doc_id"] in want:
                continue
            try:
                want[r["doc_id"]] = [(r["doc_id"], m, n, h, None) for m, n, h in _members(r["content"])]
            except Exception:
                want[r["doc_id"]] = [(r["doc_id"], None, None, None, "bad_zip")]
    got = [tuple(x) for x in Q.unzip_members(spark, folder).collect()]
    ok, diff = same_rows(got, [row for rows in want.values() for row in rows])
    assert ok, diff


def test_price_archive_ingest(spark, folder):
    import datetime as dt

    months = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]
    plan = Q.partition_plan(spark, folder).filter("valid and dataset = 'precios_if'").select("period").distinct()
    days = [r[0] for r in plan.collect()]
    latest = {}
    for r in load(folder):
        if r["dataset"] == "precios_if":
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            if r["period"] not in latest or key < latest[r["period"]][0]:
                latest[r["period"]] = (key, r)
    want = []
    for p in days:
        d = dt.date(int(p[:4]), int(p[4:6]), int(p[6:]))
        key = f"{d:%Y}/{months[d.month - 1]}/p{p}.zip"
        if p not in latest:
            want.append((d, key, "missing", 0))
            continue
        r = latest[p][1]
        o, members = _outcome(r), 0
        if r["status"] == 200 and r["content"] is not None:
            try:
                members = len(_members(r["content"]))
            except Exception:
                if o == "ok":
                    o = "parse_failed"
        want.append((d, key, o, members))
    got = [tuple(x) for x in Q.price_archive_ingest(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def _published(rows):
    markers = {
        "carteras_agregadas": lambda h: "genera_xsl_v2.0.php" in h,
        "carteras_inversion": lambda h: "genera_desagregada_xsl_v2.0.php" in h,
        "eeff": lambda h: "loadCuadroFecuFondo.php" in h and "tipo=html" in h,
    }
    latest = {}
    for r in rows:
        if r["link_idx"] is None and r["status"] == 200 and r["dataset"] in markers:
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            k = (r["dataset"], r["period"])
            if k not in latest or key < latest[k][0]:
                latest[k] = (key, r)
    out = {}
    for (ds, period), (_, r) in latest.items():
        n = 0
        if r["content"] is not None and _text_type(r["content_type"]):
            html = decode(r["content"], r["charset"])[0]
            n = sum(1 for link in page_links(html, r["url"]) if markers[ds](link[1]))
        out[(ds, period)] = n
    return out


def test_ingest_html_tables(spark, folder):
    rows = load(folder)
    pages = decoded_pages(rows)
    html_sets = ("carteras_agregadas", "carteras_inversion", "eeff")
    want = []
    for (ds, period, name), (r, _) in chosen_pages(rows, pages, html_sets).items():
        grid = first_table_grid(pages[r["doc_id"]][0])
        if not grid:
            want.append((ds, period, name, r["doc_id"], None, None, None, None, None, None, "no_table"))
            continue
        first = 2 if len(grid) >= 2 else 1
        h1 = grid[1] if len(grid) >= 2 else None
        for i, row in enumerate(grid):
            if i < first or all(v is None for v in row):
                continue
            for c in range(1, len(row)):
                t = rewrite_number_tokens(row[c])
                t = t.strip() if t is not None else None
                value = float(t) if t is not None and PLAIN.match(t) else None
                want.append((ds, period, name, r["doc_id"], i, c, row[0], grid[0][c], h1[c] if h1 else None, value, None))
    by_url = defaultdict(list)
    for r in rows:
        if r["link_idx"] is not None and r["dataset"] in html_sets:
            by_url[r["url"]].append(r)
    for url, fetches in by_url.items():
        reasons = [(validity(r, pages.get(r["doc_id"], (None, None))[0]), r) for r in fetches]
        if any(reason is None for reason, _ in reasons):
            continue
        reason, r = min(reasons, key=lambda x: (-x[1]["fetched_at"].timestamp(), x[1]["attempt"], x[1]["doc_id"]))
        want.append((r["dataset"], r["period"], None, r["doc_id"], None, None, None, None, None, None, f"invalid_page:{reason}"))
    got = [tuple(x) for x in Q.ingest_html_tables(spark, folder).collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff


def test_diversification_panel(spark, folder):
    rows = load(folder)
    pages = decoded_pages(rows)
    latest = {}
    for r in rows:
        if r["link_idx"] is None and r["status"] == 200 and r["dataset"] == "carteras_agregadas":
            key = (-r["fetched_at"].timestamp(), r["doc_id"])
            if r["period"] not in latest or key < latest[r["period"]][0]:
                latest[r["period"]] = (key, r)
    wanted_urls = {}
    for period, (_, r) in latest.items():
        if r["doc_id"] not in pages:
            continue
        for link in page_links(pages[r["doc_id"]][0], r["url"]):
            if link[3] == "Html" and "genera_xsl_v2.0.php" in link[1] and link[6] is not None and "Diversificación" in link[6]:
                wanted_urls[period] = link[2]
                break
    best = {}
    for r in rows:
        if r["dataset"] != "carteras_agregadas" or r["link_idx"] is None or wanted_urls.get(r["period"]) != r["url"]:
            continue
        if validity(r, pages.get(r["doc_id"], (None, None))[0]) is not None:
            continue
        key = (-r["fetched_at"].timestamp(), r["attempt"], r["doc_id"])
        if r["period"] not in best or key < best[r["period"]][0]:
            best[r["period"]] = (key, r)
    want = []
    for period, (_, r) in best.items():
        grid = first_table_grid(pages[r["doc_id"]][0])
        if len(grid) < 2:
            continue
        for i, row in enumerate(grid[2:], start=2):
            if all(v is None for v in row):
                continue
            for c in range(1, len(row)):
                value = _cell_rule(row[c])
                if value is None:
                    continue
                metric = grid[1][c].replace("MMUS$", "MMUSD").replace("%Fondo", "PCT") if grid[1][c] is not None else None
                column = "_".join(x for x in (grid[0][c], metric) if x is not None)
                want.append((period, i, row[0].strip() if row[0] is not None else None, column, value))
    wide = Q.diversification_panel(spark, folder)
    value_cols = [c for c in wide.columns if c not in ("period", "row_idx", "instrument")]
    long = wide.unpivot(["period", "row_idx", "instrument"], value_cols, "column", "value")
    got = [tuple(x) for x in long.filter("value is not null").collect()]
    ok, diff = same_rows(got, want)
    assert ok, diff
