"""Reading stored HTML pages into a compact digest of their tables, rows, cells and links.

This is the only Python that touches row data: one ``mapInArrow`` pass parses each page once
with the standard library's ``html.parser`` and returns, per page, the text nodes and document
positions that the extraction rules need. All rules (which table, which row, keys, labels,
routing) are Spark expressions over the digest, in :mod:`curul.operators.pages`.

Tree building follows the behaviour of a lenient parser: an end tag closes every element
opened after its match, a stray end tag is ignored, void elements do not nest, and rows and
cells are collected at any depth (a cell of a nested table also belongs to the outer row).
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from curul.llm.common import text_slices

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
SKIP_TEXT = {"script", "style", "template"}
#: Elements whose content isn't markup, or isn't in some versions of the standard parser.
RAW_TEXT = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "noscript", "xmp", "plaintext"}
_SPACE = r"[ \t\n\r\f]"
_VALUE = rf"""="[^"]*"|='[^']*'|=[-.#%:\w]+(?={_SPACE}|$)"""
#: What stands between ``<`` and ``>`` in a well-formed tag, comment or document type.
TAG = re.compile(rf"""!(?:--.*--|(?i:doctype).*)|(/?)([a-zA-Z][a-zA-Z0-9]*)"""
                 rf"""((?:{_SPACE}+[a-zA-Z][-\w]*(?:{_VALUE})?)*){_SPACE}*(/?)""", re.DOTALL)
ATTRIBUTE = re.compile(rf"{_SPACE}([a-zA-Z][-\w]*)({_VALUE}|)")
#: Rows and cells as most pages write them, without attributes, which need no search for any, where the standard parser reads a page.
PLAIN_TAG = re.compile(r"</?(t[rdh])>")
#: Bytes of pages whose digests are held at once.
SLICE_BYTES = 1 << 18

_NODES = ArrayType(StringType())
CELL = StructType([
    StructField("nodes", _NODES),
    StructField("has_link", BooleanType()),
    StructField("link_href", StringType()),
    StructField("link_nodes", _NODES),
])
LINK = StructType([
    StructField("href", StringType()),
    StructField("url", StringType()),
    StructField("nodes", _NODES),
])
ROW = StructType([
    StructField("pos", IntegerType()),
    StructField("tables", ArrayType(IntegerType())),
    StructField("th", ArrayType(_NODES)),
    StructField("td", ArrayType(CELL)),
    StructField("links", ArrayType(LINK)),
])
TABLE = StructType([
    StructField("pos", IntegerType()),
    StructField("classes", ArrayType(StringType())),
    StructField("nodes", _NODES),
])
DIGEST = StructType([
    StructField("title", _NODES),
    StructField("tables", ArrayType(TABLE)),
    StructField("rows", ArrayType(ROW)),
    StructField("onclicks", ArrayType(StringType())),
])


def read_tag(written: str) -> tuple[str, str, tuple] | None:
    """Kind, name and attributes of a tag from what stands between ``<`` and ``>``; None where it isn't well-formed."""
    m = TAG.fullmatch(written)
    if m is None:
        return None
    end, name, attributes, closed = m.groups()
    if name is None:
        return "comment", "", ()
    name = name.lower()
    if end:
        return None if attributes or closed else ("end", name, ())
    if name in RAW_TEXT:
        return "raw", name, ()
    values = ((n.lower(), v[2:-1] if v[1:2] in ("'", '"') else v[1:] if v else None) for n, v in ATTRIBUTE.findall(attributes))
    return "empty" if closed else "start", name, tuple((n, v and unescape(v)) for n, v in values)


#: Tags recur from page to page; longer ones seldom do.
KNOWN_LENGTH = 100
known_tag = lru_cache(maxsize=4096)(read_tag)


class _Digest(HTMLParser):
    def __init__(self, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.base = base_url or ""
        self.stack: list[tuple[str, int]] = []  # open elements, each with the number of records open around it
        self.open: list[tuple[str, dict]] = []  # open tables, rows, cells and links with their records
        self.pos = 0
        self.title = None
        self.title_depth = None  # elements around the title while it is open
        self.tables: list[dict] = []
        self.rows: list[dict] = []
        self.onclicks: list[str] = []
        self.skip = 0

    def read(self, html: str) -> None:
        """Read a whole page: well-formed tags are taken here, the rest is left to the standard parser."""
        pieces = html.split("<")  # a text, then tags with the text after each
        self.handle_data(unescape(pieces[0]))
        k = 1
        while k < len(pieces):
            written, whole, text = pieces[k].partition(">")
            tag = (known_tag if len(written) <= KNOWN_LENGTH else read_tag)(written) if whole else None
            if tag is None:
                break
            kind, name, attributes = tag
            if kind == "raw":
                close = re.compile(rf"/{name}\s*>", re.IGNORECASE)
                last = next((j for j in range(k + 1, len(pieces)) if close.match(pieces[j])), None)
                if last is None:
                    break
                written, _, text = pieces[last].partition(">")
                self.feed("<" + "<".join([*pieces[k:last], written]) + ">")
                k = last
                if self.rawdata or self.cdata_elem is not None:  # it ends further on
                    self.feed("<".join([text, *pieces[k + 1:]]))
                    self.close()
                    return
            elif kind == "end":
                self.handle_endtag(name)
            elif kind == "start":
                self.handle_starttag(name, attributes)
            elif kind == "empty":
                self.handle_startendtag(name, attributes)
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
            k += 1
        if k < len(pieces):
            self.feed("<" + "<".join(pieces[k:]))
        self.close()

    def _absolute(self, href: str) -> str:
        """The link's full address; a malformed one stays as written."""
        try:
            return urljoin(self.base, href)
        except ValueError:
            return href

    def updatepos(self, i, j):
        """Line numbers, which nothing here needs, aren't counted."""
        return j

    def parse_starttag(self, i):
        plain = PLAIN_TAG.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1], [])
        return plain.end()

    def parse_endtag(self, i):
        plain = PLAIN_TAG.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def parse_marked_section(self, i, report=1):
        """Sections that the parser doesn't know are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        self.pos += 1
        around = len(self.open)
        a, classes = {}, []
        if attrs:
            a = dict(attrs)
            if a.get("onclick") is not None:
                self.onclicks.append(a["onclick"])
            classes = (a.get("class") or "").split()
            if "tituloN" in classes and self.title is None:
                self.title, self.title_depth = [], len(self.stack)
        if tag in ("td", "th"):
            rec = {"nodes": [], "has_link": False, "link_href": None, "link_nodes": None}
            for t, r in self.open:
                if t == "tr":
                    r[tag].append(rec["nodes"] if tag == "th" else rec)
            self.open.append((tag, rec))
        elif tag == "tr":
            rec = {"pos": self.pos, "tables": [r["pos"] for t, r in self.open if t == "table"],
                   "th": [], "td": [], "links": []}
            self.rows.append(rec)
            self.open.append((tag, rec))
        elif tag == "table":
            rec = {"pos": self.pos, "classes": classes, "nodes": []}
            self.tables.append(rec)
            self.open.append((tag, rec))
        elif tag == "a" and self.open:
            self._open_link(a.get("href"))
        if tag in SKIP_TEXT:
            self.skip += 1
        if tag not in VOID:
            self.stack.append((tag, around))

    def _open_link(self, href: str | None) -> None:
        """Note a link in the rows around it, and in the cells around it that have none yet."""
        rec = {"nodes": []}
        rows = [r for t, r in self.open if t == "tr"]
        if href is not None and rows:
            link = {"href": href, "url": self._absolute(href), "nodes": rec["nodes"]}
            for r in rows:
                r["links"].append(link)
        for t, r in self.open:
            if t == "td" and not r["has_link"]:
                r["has_link"] = True
                r["link_href"] = href if href is not None else ""
                r["link_nodes"] = rec["nodes"]
        self.open.append(("a", rec))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if self.skip:
                    self.skip -= sum(t in SKIP_TEXT for t, _ in self.stack[i:])
                del self.open[self.stack[i][1]:]
                del self.stack[i:]
                if self.title_depth is not None and i <= self.title_depth:
                    self.title_depth = None
                return

    def handle_data(self, data):
        if self.skip or not self.open and self.title_depth is None:
            return
        text = data.strip()
        if not text:
            return
        if self.title_depth is not None and len(self.stack) > self.title_depth:
            self.title.append(text)
        for t, r in self.open:
            if t != "tr":
                r["nodes"].append(text)


def digest(html: str | None, base_url: str | None = None) -> dict | None:
    """Digest of one page; None when the page is missing."""
    if html is None:
        return None
    p = _Digest(base_url)
    p.read(html)
    return {"title": p.title, "tables": p.tables, "rows": p.rows, "onclicks": p.onclicks}


def decode(content: bytes | None, encoding: str = "windows-1252") -> str | None:
    """Decode stored page bytes, replacing undecodable bytes."""
    return None if content is None else content.decode(encoding, errors="replace")


def digest_batches(batches, pass_through: list[str], html_column: str = "html",
                   url_column: str = "url", encoding: str = "windows-1252"):
    """``mapInArrow`` body: pass the listed columns through and add ``digest``.

    A digest takes many times the memory of its page, so a batch is read and returned a few pages at a time.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    digest_type = to_arrow_type(DIGEST)
    for batch in text_slices(batches, html_column, SLICE_BYTES):
        data = batch.to_pydict()
        pages = data[html_column]
        urls = data.get(url_column, [None] * batch.num_rows)
        out = []
        for h, u in zip(pages, urls):
            if isinstance(h, (bytes, bytearray)):
                h = decode(bytes(h), encoding)
            out.append(digest(h, u))
        cols = [batch.column(batch.schema.get_field_index(c)) for c in pass_through]
        cols.append(pa.array(out, type=digest_type))
        yield pa.RecordBatch.from_arrays(cols, names=pass_through + ["digest"])

