"""Every query between a chosen page and its panel, and the links and files around it, row by row."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import os

import pyarrow.parquet as pq
import pytest

from regstats import queries as Q
from regstats.sources.files import list_files
from regstats.sources.htmlparse import first_heading_text, first_table_grid, page_links, rewrite_number_tokens
from tests.compare import same_rows
from tests.test_archive_histories import _latest, _stored_members
from tests.test_brute_force import PLAIN, _cell_rule, chosen_pages, decoded_pages, load, plain_table_name, validity

HTML_SETS = ("carteras_agregadas", "carteras_inversion", "eeff")
METRICS = (("MMUS$", "MMUSD"), ("%Fondo", "PCT"))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def landed(folder):
    rows = load(folder)
    return rows, decoded_pages(rows)


@pytest.fixture(scope="module")
def grids(landed):
    rows, pages = landed
    return {r["doc_id"]: (r, name, first_table_grid(pages[r["doc_id"]][0])) for (_, _, name), (r, _) in chosen_pages(rows, pages, HTML_SETS).items()}


def compared(found, want):
    ok, diff = same_rows([tuple(r) for r in found.collect()], want)
    assert want and ok, diff


def plain_number(text):
    text = rewrite_number_tokens(text)
    return float(text.strip()) if text is not None and PLAIN.match(text.strip()) else None


def test_titles_and_table_names(spark, folder, landed):
    rows, pages = landed
    by_url = {}
    for r in rows:
        if r["link_idx"] is not None and r["dataset"] in HTML_SETS and validity(r, pages.get(r["doc_id"], (None,))[0]) is None:
            by_url.setdefault(r["url"], []).append(r)
    used = [(r, first_heading_text(pages[r["doc_id"]][0], "h3")) for r in map(_latest, by_url.values())]
    compared(Q.extract_titles(spark, folder), [(r["doc_id"], t or f"cuadro_{r['link_idx']:02d}", not t) for r, t in used])
    compared(Q.slugify_titles(spark, folder), [(r["doc_id"], plain_table_name(t, r["link_idx"])) for r, t in used])


def test_cells_and_numbers(spark, folder, grids):
    cells = [(d, i, c, text) for d, (_, _, grid) in grids.items() for i, row in enumerate(grid) for c, text in enumerate(row)]
    compared(Q.html_to_cells(spark, folder), cells)
    texts = [x for x in cells if x[3] is not None]
    compared(Q.normalize_text_numbers(spark, folder), [(*x, rewrite_number_tokens(x[3])) for x in texts])
    compared(Q.coerce_numeric(spark, folder), [(d, i, c, plain_number(t)) for d, i, c, t in texts if c])
    compared(Q.parse_locale_numbers(spark, folder), [(d, i, c, _cell_rule(t)) for d, i, c, t in cells if c and i >= 2])


def test_headers_metrics_and_empty_rows(spark, folder, grids):
    facts, kept, positions = [], [], set()
    for d, (r, _, grid) in grids.items():
        full = [i for i, row in enumerate(grid) if any(v is not None for v in row)]
        kept += [(d, i, full.index(i), c, text) for i in full for c, text in enumerate(grid[i])]
        heads = 2 if len(grid) >= 2 else 1
        for i in full:
            for c in range(1, len(grid[i]) if i >= heads else 0):
                facts.append((d, i, c, grid[i][0], grid[0][c], grid[1][c] if heads == 2 else None, grid[i][c], plain_number(grid[i][c])))
        if r["dataset"] == "carteras_agregadas":
            positions |= {(d, c) for row in grid for c in range(1, len(row))}
    compared(Q.apply_headers(spark, folder), facts)
    compared(Q.drop_empty_rows(spark, folder), kept)
    heads = {(d, c, h1) for d, _, c, _, _, h1, _, _ in facts if h1 is not None}
    compared(Q.normalize_metrics(spark, folder), [(d, c, h, h.replace(*METRICS[0]).replace(*METRICS[1])) for d, c, h in heads])
    named = [(d, c, ("A", "B", "C", "D", "E", "TOTAL")[(c - 1) // 2 % 6], METRICS[(c - 1) % 2][1]) for d, c in positions]
    compared(Q.name_columns_by_position(spark, folder), [(d, c, agent, metric, f"Fondo_{agent}_{metric}") for d, c, agent, metric in named])


def test_links(spark, folder, landed):
    rows, pages = landed
    index = {r["doc_id"]: r for r in rows if r["link_idx"] is None and r["status"] == 200 and r["dataset"] in HTML_SETS and r["doc_id"] in pages}
    links = [(r, link) for r in index.values() for link in page_links(pages[r["doc_id"]][0], r["url"])]
    compared(Q.extract_links(spark, folder), [(r["doc_id"], *link) for r, link in links])
    tables, ranks = [], {}
    for r, (pos, href, url, title, pane, _, _) in links:
        marker = {"carteras_agregadas": "genera_xsl_v2.0.php", "carteras_inversion": "genera_desagregada_xsl_v2.0.php"}.get(r["dataset"])
        if title == "Html" and marker in href if marker else (pane or "").startswith("idu_") and "loadCuadroFecuFondo.php" in href and "tipo=html" in href:
            ranks[r["doc_id"]] = ranks.get(r["doc_id"], 0) + 1
            tables.append((r["doc_id"], pos, r["dataset"], r["period"], url, ranks[r["doc_id"]]))
    compared(Q.select_table_links(spark, folder), tables)


def test_table_csv_files(spark, folder, grids, scratch):
    root = os.path.join(scratch, "csv")
    texts = {(r["dataset"], r["period"], r["table_name"]): r["value"] for r in Q.write_table_csv(spark, folder, root).collect()}
    assert texts.keys() == {(r["dataset"], r["period"], name) for r, name, grid in grids.values() if grid}
    assert {r["path"][len(root) + 1 :] for r in list_files(spark, root).collect()} == {f"{d}/{p}/{n}.csv" for d, p, n in texts}
    for r, name, grid in grids.values():
        with open(os.path.join(root, r["dataset"], r["period"], f"{name}.csv"), encoding="utf-8", newline="") as file:
            text = file.read()
        assert text == texts[r["dataset"], r["period"], name] and text.startswith("\ufeff")
        for i, (row, written) in enumerate(zip(grid, csv.reader(io.StringIO(text[1:])))):
            if i < 2:
                assert written == [v or "" for v in row]
            else:
                assert [float(v) if v else None for v in written[1:]] == [plain_number(v) for v in row[1:]]


def test_stored_members_and_panel_files(spark, folder):
    want = []
    for dataset in ("precios_if", "balance_d1"):
        want += [(dataset, period, name, len(data), hashlib.sha256(data).hexdigest()) for period, name, data in _stored_members(folder, dataset)]
    compared(Q.archive_members_written(spark, folder).drop("doc_id"), want)
    records = []
    for file in pq.read_table(os.path.join(folder, "panel_files.parquet")).to_pylist():
        lines = [x for x in csv.reader(io.StringIO(file["content"].decode("utf-8-sig", "replace"), newline="")) if x]
        head = [h.strip().lower() for h in lines[0]] if lines else []
        for n, line in enumerate(lines[1:] if "valor" in head else [], 1):
            own = dict(zip(head, line))
            value = own.get("valor") or "none"
            value = float(value) if value[-1].isdigit() or value[-1] == "." else None
            records.append((file["path"], n, *(own.get(h) or None for h in ("periodo", "fondo", "afp", "metrica", "tipoinstrumento")), value))
    compared(Q.read_long_csv(spark, folder), records)
