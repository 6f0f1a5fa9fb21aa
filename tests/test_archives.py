"""ZIP members, response outcomes and the raw archive round trip."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from regstats.operators import responses as RS
from regstats.operators.responses import refetch_list
from regstats.operators.sinks import write_raw_archive
from regstats.sources.archives import unzip_members, zip_payloads
from regstats.sources.files import list_files
from tests.fixtures import payload, payloads_df, table_page, zip_bytes


def test_safe_members_and_bad_zip(spark):
    # invented archives: unsafe member names, an HTML page sent as a ZIP, a truncated ZIP
    rows = [
        payload("z", dataset="precios_if", period="20240102", link_idx=None, content_type="application/zip",
                content=zip_bytes(["a.txt", "d/b.txt", "../x", "/y", "a..b"])),
        payload("h", dataset="precios_if", period="20240103", link_idx=None, content=b"<html>not a zip</html>"),
        payload("t", dataset="balance_d1", period="202401", link_idx=None, content_type="application/zip",
                content=zip_bytes(["m.csv"])[:20]),
    ]
    got = unzip_members(zip_payloads(payloads_df(spark, rows))).collect()
    members = sorted((r["doc_id"], r["member"], r["error"]) for r in got)
    assert members == [("h", None, "bad_zip"), ("t", None, "bad_zip"), ("z", "a.txt", None), ("z", "d/b.txt", None)]
    sha = {r["member"]: r["sha256"] for r in got if r["member"]}
    assert sha["a.txt"] == hashlib.sha256(b"content of a.txt").hexdigest()


def test_outcomes(spark):
    rows = [
        payload("a", dataset="precios_if", link_idx=None, status=404),
        payload("b", dataset="balance_d1", link_idx=None, status=200, content_type="text/html", content=b"x"),
        payload("c", dataset="balance_d1", link_idx=None, status=200, content_type="application/zip", content=b"x"),
        payload("d", link_idx=None, status=None, content=None),
        payload("e", link_idx=None, status=200, content=None),
        payload("f", link_idx=None, status=503, content=b"x"),
    ]
    got = {r["doc_id"]: r["outcome"] for r in RS.classify_responses(payloads_df(spark, rows)).collect()}
    assert got == {"a": "absent", "b": "wrong_type", "c": "ok", "d": "failed", "e": "failed", "f": "failed"}


def test_raw_archive_rerun_replaces_only_its_periods(spark, scratch):
    first = payloads_df(spark, [payload("a", period="202001", content=b"one"), payload("b", period="202002", content=b"two")])
    path = os.path.join(scratch, "raw")
    write_raw_archive(first, path)
    rerun = payloads_df(spark, [payload("c", period="202001", content=b"three")])
    rows = write_raw_archive(rerun, path).collect()
    assert rows[0]["sha256"] == hashlib.sha256(b"three").hexdigest()
    stored = {(r["doc_id"], bytes(r["content"])) for r in spark.read.parquet(path).collect()}
    assert stored == {("c", b"three"), ("b", b"two")}


def test_refetch_list_names_tables_without_a_usable_page(spark):
    links = "".join(f'<a title="Html" href="/x/genera_xsl_v2.0.php?p={n}">{n}</a>' for n in (1, 2, 2, 3))
    early, late = dt.datetime(2020, 2, 1), dt.datetime(2020, 2, 2)
    rows = [
        payload("index", link_idx=None, url="https://site.example/index", content=links.encode()),
        payload("good", link_idx=1, content=table_page()),
        payload("down", link_idx=2, status=500, fetched_at=early),
        payload("gone", link_idx=2, status=404, fetched_at=late),
        payload("gone", link_idx=2, status=404, fetched_at=late),
    ]
    got = {(r["position"], r["url"][-3:], r["attempts"], r["reason"]) for r in refetch_list(payloads_df(spark, rows)).collect()}
    assert got == {(2, "p=2", 2, "absent"), (4, "p=3", 0, "missing")}


def test_archives_and_members_are_stored_as_files(spark, scratch, caplog):
    def price(doc_id, period, content, **more):
        return payload(doc_id, dataset="precios_if", period=period, link_idx=None, content_type="application/zip", content=content, **more)

    rows = [
        price("old", "20240102", zip_bytes(["a.txt", "old.txt"])),
        price("new", "20240102", zip_bytes(["a.txt", "d/b.txt", "../x"]), fetched_at=dt.datetime(2024, 2, 2)),
        price("bad", "20240103", b"made up: no archive"),
        price("none", "20240104", None, status=404),
    ]
    requests = spark.createDataFrame([(1, "precios_if", "2024", None, None, None)], "request_id long, dataset string, lo string, hi string, fund string, requested_at timestamp")
    root = os.path.join(scratch, "prices")
    with caplog.at_level("INFO", "regstats"):
        got = {r["day"]: (r["outcome"], r["members"]) for r in RS.price_archive_ingest(payloads_df(spark, rows), requests, root).collect()}
    days = [dt.date(2024, 1, n) for n in (2, 3, 4, 5)]
    assert [got[d] for d in days] == [("ok", 2), ("parse_failed", 0), ("absent", 0), ("missing", 0)]
    assert len(got) == 262 and "1 ok, 1 absent, 0 failed, 0 wrong_type, 1 parse_failed, 259 missing" in caplog.text
    stored = {r["path"][len(root) + 1 :]: r["length"] for r in list_files(spark, root).collect()}
    assert set(stored) == {"2024/01/zip/p20240102.zip", "2024/01/zip/p20240103.zip", "2024/01/txt/20240102/a.txt", "2024/01/txt/20240102/d%2Fb.txt"}
    with open(os.path.join(root, "2024/01/zip/p20240102.zip"), "rb") as file:
        assert file.read() == rows[1][-1]
