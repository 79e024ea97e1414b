"""Pages are reduced to digests in small batches."""

import pyarrow as pa

from curul.functions import html_digest


def test_pages_are_read_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(html_digest, "SLICE_BYTES", 100)
    pages = [f"<table><tr><td>{'x' * 90}{i}</td></tr></table>" for i in range(6)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(6)), "html": pages})
    found = list(html_digest.digest_batches([batch], ["page_id"]))
    assert len(found) > 3 and [i for b in found for i in b.column("page_id").to_pylist()] == list(range(6))
    assert [d["rows"][0]["td"][0]["nodes"] for b in found for d in b.column("digest").to_pylist()] == [[f"{'x' * 90}{i}"] for i in range(6)]


def digest_of(page, read):
    parser = html_digest._Digest("https://site.example.org/")
    read(parser, page)
    return parser.title, parser.tables, parser.rows, parser.onclicks


def fed(parser, page):
    parser.feed(page)
    parser.close()


def test_well_formed_tags_need_no_search_by_the_standard_parser(monkeypatch):
    page = ('<!DOCTYPE html><!-- a --><div class="tituloN">Dip. x</div><table class=\'TFtable\' width=50%><tr><td nowrap>a &amp; b<br/></td>'
            '<td><a href="p.php?a=1&amp;b=2" onclick="f(\'Referencia=3\')">c</a></td ></tr></table>')
    want = digest_of(page, fed)
    searched = []
    monkeypatch.setattr(html_digest.HTMLParser, "parse_starttag", lambda self, i: searched.append(i))
    assert digest_of(page, html_digest._Digest.read) == want and not searched


def test_odd_markup_is_read_as_by_the_standard_parser():
    # Markup made up for the test, most of it broken.
    odd = ["a < b > c", "<td a=1b=2>x", '<a href="a>b">y</a>', "<a href=x/>y</a>", '<a title= "x>y">z</a>', "<!-- a > <td> -->", "<!-->", "</td x=1>",
           "<script>if (a<b) '</td>'</script>", "<style>td</style >", "<title>a<b>c</title>", "<script>x", "<td\xa0class='x'>", "&amp", "<a", "<"]
    for first in odd:
        for second in odd:
            page = f"<table class=t><tr><td>1{first}2</td><th>{second}3</th></tr><tr><td>4</td></tr></table>5"
            assert digest_of(page, html_digest._Digest.read) == digest_of(page, fed), page
