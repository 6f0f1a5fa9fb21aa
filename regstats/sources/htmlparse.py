"""Small per-page HTML readers used inside Spark tasks.

Each function takes one decoded page and returns plain Python values. They are
called from Arrow-batched stages (see ``regstats.sources.pages``), never on the
Spark driver. Only the standard library is used, so executors need nothing extra.
"""

from __future__ import annotations

import html as _html
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

from regstats.functions.numbers import NUMBER_TOKEN

# HTML elements that never have an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Attributes of a tag: a quote opens a value only after '=', and may then hold '>'.
_IN_TAG = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
# Parts of a page that hold no elements: comments, scripts and styles.
NO_ELEMENTS = r"<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_NO_ELEMENTS = re.compile(NO_ELEMENTS.replace(r"\z", r"\Z"), re.IGNORECASE | re.DOTALL)

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def collapse_ws(text: str | None) -> str | None:
    """Trim and turn every whitespace run into one space; empty gives None."""
    if text is None:
        return None
    out = " ".join(text.split())
    return out or None


def _span(value: str | None) -> int:
    try:
        return max(int((value or "1").strip()), 1)
    except ValueError:
        return 1


def expand_grid(rows: list[list[tuple[str | None, int, int]]]) -> list[list[str | None]]:
    """Places cells on a grid: spans copy their text, short rows are padded."""
    grid: list[list[str | None]] = []
    pending: dict[int, list] = {}  # column -> [rows left, text]
    for cells in rows:
        out: list[str | None] = []
        c = 0

        def fill_pending():
            nonlocal c
            while c in pending:
                left_text = pending[c]
                out.append(left_text[1])
                left_text[0] -= 1
                if left_text[0] == 0:
                    del pending[c]
                c += 1

        for text, colspan, rowspan in cells:
            fill_pending()
            for _ in range(colspan):
                out.append(text)
                if rowspan > 1:
                    pending[c] = [rowspan - 1, text]
                c += 1
        # Spans from above that lie past the last cell of this row.
        while pending and max(pending) >= c:
            if c in pending:
                fill_pending()
            else:
                out.append(None)
                c += 1
        grid.append(out)
    width = max((len(r) for r in grid), default=0)
    for r in grid:
        r.extend([None] * (width - len(r)))
    return grid


_TABLE_TAG = re.compile(_NO_ELEMENTS.pattern + rf"|<(/?)table(?=[\s>/])({_IN_TAG})>", re.IGNORECASE | re.DOTALL)

# Markup tokens of a table region: comments, tags (quoted attribute values may
# hold '>'), declarations, text runs, and a lone '<' that starts no tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(/?)([A-Za-z][A-Za-z0-9:-]*)({_IN_TAG})>"
    r"|<[!?][^>]*>"
    r"|([^<]+)"
    r"|<",
    re.DOTALL,
)
_ATTR = re.compile(r"([A-Za-z_:][-A-Za-z0-9_:.]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in ("script", "style")}


_NO_ATTRS: dict = {}


def _attrs(raw: str) -> dict:
    """Attributes that matter for the grid; others are not parsed."""
    low = raw.lower()
    if "span" not in low and "style" not in low:
        return _NO_ATTRS
    out: dict = {}
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if name not in out:
            v = next((g for g in (m.group(2), m.group(3), m.group(4)) if g is not None), None)
            out[name] = _html.unescape(v) if v else v
    return out


def _hidden(a: dict) -> bool:
    style = a.get("style")
    return bool(style) and _HIDDEN.search(style) is not None


def _table_rows(html: str, start: int) -> list:
    """Rows of the table opening at ``start``: (text, colspan, rowspan) per visible cell."""
    rows: list = []
    row = None
    row_hidden = False
    cell = None  # [pieces, colspan, rowspan, hidden]
    depth = 0
    hide_tag = None
    hide_depth = 0

    def close_cell():
        nonlocal cell
        if cell is not None:
            if row is not None and not cell[3]:
                row.append((collapse_ws(_html.unescape("".join(cell[0]))), cell[1], cell[2]))
            cell = None

    def close_row():
        nonlocal row, row_hidden
        close_cell()
        if row is not None and not row_hidden:
            rows.append(row)
        row = None
        row_hidden = False

    pos, n = start, len(html)
    while pos < n:
        m = _TOKEN.match(html, pos)
        pos = m.end()
        name = m.group(2)
        if name is None:
            text = m.group(4)
            if text is None and m.group(0) == "<":
                text = "<"
            if text is not None and hide_tag is None and cell is not None:
                cell[0].append(text)
            continue
        tag = name.lower()
        if m.group(1) != "/":
            if tag in _RAW_END:
                end = _RAW_END[tag].search(html, pos)
                pos = end.end() if end else n
                continue
            if depth == 0:
                if tag == "table":
                    depth = 1
                continue
            if hide_tag is not None:
                if tag == hide_tag:
                    hide_depth += 1
                continue
            if tag == "br" and cell is not None:
                cell[0].append(" ")
            elif tag == "table":
                depth += 1
            elif depth > 1:
                continue
            elif tag == "tr":
                close_row()
                row = []
                raw = m.group(3)
                row_hidden = bool(raw) and _hidden(_attrs(raw))
            elif tag in ("td", "th"):
                close_cell()
                if row is None:
                    row = []
                    row_hidden = False
                a = _attrs(m.group(3)) if m.group(3) else _NO_ATTRS
                if a:
                    cell = [[], _span(a.get("colspan")), _span(a.get("rowspan")), _hidden(a)]
                else:
                    cell = [[], 1, 1, False]
            elif m.group(3) and tag not in VOID_TAGS and not m.group(3).rstrip().endswith("/") and _hidden(_attrs(m.group(3))):
                hide_tag = tag
                hide_depth = 1
        else:
            if depth == 0:
                continue
            if hide_tag is not None:
                if tag == hide_tag:
                    hide_depth -= 1
                    if hide_depth == 0:
                        hide_tag = None
                continue
            if tag == "table":
                depth -= 1
                if depth == 0:
                    close_row()
                    return rows
            elif depth > 1:
                continue
            elif tag == "tr":
                close_row()
            elif tag in ("td", "th"):
                close_cell()
    close_row()
    return rows


def _first_visible_table(html: str) -> int | None:
    """Where the first table opens that is no comment, script or hidden table."""
    hidden = 0  # depth inside a hidden table
    for m in _TABLE_TAG.finditer(html):
        if m.group(2) is None:
            continue
        if m.group(2):
            hidden = max(hidden - 1, 0)
        elif hidden or _hidden(_attrs(m.group(3))):
            hidden += 1
        else:
            return m.start()
    return None


def first_table_grid(html: str | None) -> list[list[str | None]]:
    """Grid of the first visible <table> of a page; empty when there is none.

    Reading stops once that table closes, so later tables are skipped.
    """
    start = _first_visible_table(html) if html else None
    return [] if start is None else expand_grid(_table_rows(html, start))


class _TitleReader(HTMLParser):
    def __init__(self, tag: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.depth = 0
        self.done = False
        self.pieces: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == self.tag:
            self.depth += 1

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == self.tag and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.depth and not self.done:
            self.pieces.append(data)


def first_heading_text(html: str | None, tag: str = "h3") -> str | None:
    """Text of the first ``tag`` element, entities unescaped, its pieces joined by one space.

    Only the stretch from the first opening tag to the first closing tag is
    parsed; without a closing tag the rest of the page is.
    """
    if not html:
        return None
    html = _NO_ELEMENTS.sub("", html)
    start = re.search(rf"<{tag}[\s>/]", html, re.IGNORECASE)
    if start is None:
        return None
    end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, start.end())
    snippet = html[start.start() : end.end()] if end else html[start.start() :]
    reader = _TitleReader(tag)
    reader.feed(snippet)
    reader.close()
    if not reader.pieces and not reader.done and reader.depth == 0:
        return None
    return collapse_ws(" ".join(reader.pieces))


class _LinkReader(HTMLParser):
    """Anchors with their enclosing tab pane, table row and list item."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = []  # [tag, info]
        self.links: list[dict] = []
        self.rows: list[list[list[str]]] = []  # per row: cell text pieces
        self.items: list[list[str]] = []  # per <li>: text pieces

    def _pop_to(self, tag) -> bool:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return True
        return False

    def _close_implied(self, tag):
        # Start tags that end an open element of the same kind.
        if tag == "li":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t in ("ul", "ol"):
                    break
                if t == "li":
                    del self.stack[i:]
                    break
        elif tag in ("td", "th"):
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t in ("tr", "table"):
                    break
                if t in ("td", "th"):
                    del self.stack[i:]
                    break
        elif tag == "tr":
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t == "table":
                    break
                if t == "tr":
                    del self.stack[i:]
                    break

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        a = dict(attrs)
        info = None
        if tag == "tr":
            self.rows.append([])
            info = len(self.rows) - 1
        elif tag in ("td", "th"):
            row = self._innermost("tr")
            if row is not None:
                self.rows[row].append([])
                info = (row, len(self.rows[row]) - 1)
        elif tag == "li":
            self.items.append([])
            info = len(self.items) - 1
        elif tag == "div":
            classes = (a.get("class") or "").split()
            info = a.get("id") if "tab-pane" in classes else False
        if tag == "a" and "href" in a and a["href"] is not None:
            pane = None
            for t, inf in reversed(self.stack):
                if t == "div" and inf is not False:
                    pane = inf
                    break
            self.links.append(
                {
                    "href": a["href"],
                    "title": a.get("title"),
                    "pane_id": pane,
                    "row": self._innermost("tr"),
                    "item": self._innermost("li"),
                }
            )
        if tag not in VOID_TAGS:
            self.stack.append([tag, info])

    def _innermost(self, tag):
        for t, inf in reversed(self.stack):
            if t == tag:
                return inf
            if tag in ("tr",) and t == "table":
                return None
        return None

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._pop_to(tag)

    def handle_endtag(self, tag):
        self._pop_to(tag)

    def handle_data(self, data):
        for t, inf in self.stack:
            if t == "li":
                self.items[inf].append(data)
        for t, inf in reversed(self.stack):
            if t in ("td", "th") and inf is not None:
                self.rows[inf[0]][inf[1]].append(data)
                break
            if t == "tr":
                break


def page_links(html: str | None, base_url: str | None) -> list[tuple]:
    """Every anchor with an href, in document order.

    Returns tuples ``(pos, href, abs_url, title, pane_id, row_label, item_text)``.
    """
    if not html:
        return []
    reader = _LinkReader()
    reader.feed(html)
    reader.close()
    out = []
    for pos, link in enumerate(reader.links, start=1):
        href = link["href"]
        row_label = None
        if link["row"] is not None:
            cells = reader.rows[link["row"]]
            if len(cells) >= 2:
                row_label = "".join(cells[1]).strip()
        item_text = None
        if link["item"] is not None:
            item_text = " ".join("".join(reader.items[link["item"]]).split())
        try:
            abs_url = urljoin(base_url or "", href)
        except ValueError:
            abs_url = None
        out.append((pos, href, abs_url, link["title"], link["pane_id"], row_label, item_text))
    return out


# Pieces of a page that the number rewrite must leave as written: comments,
# script and style blocks, tags and character references.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b.*?(?:</\1\s*>|\Z)"
    rf"|<[!?/]?[A-Za-z]{_IN_TAG}>?"
    r"|&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);?",
    re.IGNORECASE | re.DOTALL,
)

_NUMBER = re.compile(NUMBER_TOKEN)


def rewrite_number_tokens(text: str | None) -> str | None:
    """Drops thousands dots and turns the decimal comma into a dot, per token."""
    if text is None:
        return None
    return _NUMBER.sub(lambda m: m.group(0).replace(".", "").replace(",", "."), text)


def rewrite_page_numbers(html: str | None) -> str | None:
    """Applies the number rewrite to text nodes only; markup stays byte for byte."""
    if html is None:
        return None
    out = []
    last = 0
    for m in _MARKUP.finditer(html):
        if m.start() > last:
            out.append(rewrite_number_tokens(html[last : m.start()]))
        out.append(m.group(0))
        last = m.end()
    if last < len(html):
        out.append(rewrite_number_tokens(html[last:]))
    return "".join(out)
