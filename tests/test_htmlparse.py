"""Per-page readers: table grid, headings, anchors and text-node rewriting."""

from __future__ import annotations

from regstats.sources.htmlparse import (
    first_heading_text,
    first_table_grid,
    page_links,
    rewrite_page_numbers,
)

PORTFOLIO = """<h3>Cuadro N&ordm; 1: Cartera agregada</h3>
<table>
<tr><th rowspan=2>Tipo</th><th colspan=2>A</th><th colspan=2>TOTAL</th></tr>
<tr><th>MMUS$</th><th>%Fondo</th><th>MMUS$</th><th>%Fondo</th></tr>
<tr><td>Acciones</td><td>4.471,70</td><td>12,5</td><td>12.345</td><td>20,0</td></tr>
<tr><td>Bonos</td><td>-</td><td></td><td>-1.234,5</td><td>0,1</td></tr>
</table>
<table><tr><td>second</td></tr></table>"""


def test_grid_expands_spans_and_ignores_later_tables():
    g = first_table_grid(PORTFOLIO)
    assert g[0] == ["Tipo", "A", "A", "TOTAL", "TOTAL"]
    assert g[1] == ["Tipo", "MMUS$", "%Fondo", "MMUS$", "%Fondo"]
    assert g[2] == ["Acciones", "4.471,70", "12,5", "12.345", "20,0"]
    assert g[3] == ["Bonos", "-", None, "-1.234,5", "0,1"]
    assert len(g) == 4


def test_unclosed_cells_hidden_rows_short_rows_and_entities():
    html = (
        "<table><tr><td>a<td>b&nbsp; c<td>1</tr>"
        "<tr style='display: none'><td>hidden</td></tr>"
        "<tr><td>short</tr>"
        "<tr><td style=display:none>x</td><td>y</td></tr></table>"
    )
    g = first_table_grid(html)
    assert g == [["a", "b c", "1"], ["short", None, None], ["y", None, None]]


def test_no_table_gives_empty_grid():
    assert first_table_grid("<p>nothing</p>") == []
    assert first_table_grid(None) == []


def test_rowspan_below_and_at_row_end():
    html = "<table><tr><td rowspan=3>L</td><td>1</td><td rowspan=2>R</td></tr><tr><td>2</td></tr><tr><td>3</td></tr></table>"
    assert first_table_grid(html) == [["L", "1", "R"], ["L", "2", "R"], ["L", "3", None]]


def test_heading_text():
    assert first_heading_text(PORTFOLIO) == "Cuadro Nº 1: Cartera agregada"
    assert first_heading_text("<h3>  a \n  b </h3>") == "a b"
    assert first_heading_text("<h1>x</h1>") is None
    assert first_heading_text("<H3>***</H3>") == "***"


INDEX = """<li>Diversificación <a title="Html" href="/x/genera_xsl_v2.0.php?p=1">1</a></li>
<a title="Excel" href="/x/genera_xsl_v2.0.php?p=2">2</a>
<table><tr><td>3</td><td>Fondo A</td><td><a href="/x/genera_xsl2xls.php?p=3">3</a></td></tr></table>
<div class="tab-pane" id="idu_1"><a href="loadCuadroFecuFondo.php?tipo=html&amp;p=4">4</a>
<a href="loadCuadroFecuFondo.php?tipo=xls&amp;p=5">5</a></div>
<a href="loadCuadroFecuFondo.php?tipo=html&amp;p=6">6</a>"""


def test_links_with_context():
    links = page_links(INDEX, "https://site.example/dir/indice.php")
    assert [l[0] for l in links] == [1, 2, 3, 4, 5, 6]
    first = links[0]
    assert first[2] == "https://site.example/x/genera_xsl_v2.0.php?p=1"
    assert first[3] == "Html" and first[6] == "Diversificación 1"
    assert links[2][5] == "Fondo A"
    assert links[3][1] == "loadCuadroFecuFondo.php?tipo=html&p=4"
    assert links[3][2] == "https://site.example/dir/loadCuadroFecuFondo.php?tipo=html&p=4"
    assert links[3][4] == "idu_1" and links[5][4] is None


def test_page_number_rewrite_leaves_markup():
    html = '<td class="n" data-x="1.234">1.234,5</td><script>var a="2.500,1";</script>&#160;3.000'
    assert rewrite_page_numbers(html) == '<td class="n" data-x="1.234">1234.5</td><script>var a="2.500,1";</script>&#160;3000'


def test_first_table_is_the_first_visible_one():
    shown = "<table><tr><td>shown</td></tr></table>"
    for before in (
        "<!-- <table><tr><td>comment</td></tr></table> -->",
        "<script>var t = '<table><tr><td>x</td></tr></table>'</script>",
        "<table style='display:none'><tr><td><table><tr><td>in</td></tr></table></td></tr></table>",
    ):
        assert first_table_grid(before + shown) == [["shown"]]


def test_stray_quotes_line_breaks_and_wide_spans():
    assert first_table_grid('<table><tr><td title=5">a</td><td title="x > 1">b</td></tr></table>') == [["a", "b"]]
    assert first_table_grid("<table><tr><td>Fondo<br>A</td></tr></table>") == [["Fondo A"]]
    assert first_table_grid("<table><tr><td colspan=1500>w</td></tr></table>") == [["w"] * 1500]


def test_headings_outside_comments_with_pieces_apart():
    assert first_heading_text("<!-- <h3>old</h3> --><H3>Cuadro<br>N&ordm; 1</H3>", "h3") == "Cuadro Nº 1"


def test_numbers_in_attributes_stay():
    page = '<td title="x > 1.234,5">1.234,5</td>'
    assert rewrite_page_numbers(page) == '<td title="x > 1.234,5">1234.5</td>'
