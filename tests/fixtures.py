"""Small hand-built inputs shared by the tests (all invented for the tests)."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from regstats.sources.tables import PAYLOAD_SCHEMA

TABLE_PAGE = """<html><body><h3>Cuadro N&ordm; 1: Cartera agregada</h3>
<table>
<tr><th rowspan=2>Tipo</th><th colspan=2>A</th><th colspan=2>TOTAL</th></tr>
<tr><th>MMUS$</th><th>%Fondo</th><th>MMUS$</th><th>%Fondo</th></tr>
<tr><td>Acciones</td><td>4.471,70</td><td>12,5</td><td>12.345</td><td>20,0</td></tr>
<tr><td>Bonos</td><td>-</td><td></td><td>-1.234,5</td><td>0,1</td></tr>
</table>
<p>{pad}</p></body></html>"""


def table_page(pad: int = 400) -> bytes:
    return TABLE_PAGE.format(pad="x" * pad).encode("utf-8")


def zip_bytes(names) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for n in names:
            zf.writestr(n, f"content of {n}")
    return buf.getvalue()


def payload(doc_id, dataset="carteras_agregadas", period="202001", url=None, link_idx=1, attempt=1,
            status=200, content_type="text/html", charset=None, fetched_at=None, content=b""):
    return (
        doc_id,
        dataset,
        period,
        url or f"https://site.example/est/genera_xsl_v2.0.php?fecha={period}&cuadro={link_idx}",
        link_idx,
        attempt,
        status,
        content_type,
        charset,
        fetched_at or dt.datetime(2020, 2, 1, 10, 0, 0),
        content,
    )


def payloads_df(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)
