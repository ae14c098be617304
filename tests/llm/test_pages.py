"""Web archives and page texts.  All pages are made up for the tests."""

import gzip
import hashlib

from vaultmart.llm import warc
from vaultmart.llm.html_text import extract_main_text, main_text
from vaultmart.sources.tables import new_work_dir

LONG = "<p>" + "A long page, seen twice. " * 60 + "\r\n\r\nWARC/1.1\r\n</p>"
PAGES = [(1, "http://a.example/x y", LONG), (2, None, "short"), (3, "u", "short"), (4, "u", LONG), (5, "u", None), (None, "u", LONG), (6, "u", "é" * 600), (7, "u", "")]


def test_archives_round_trip(spark):
    folder = new_work_dir(spark, "test-archives")
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{folder}/plain")
    warc.normalise(spark, f"{folder}/plain", folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{folder}/archives").collect()}
    assert len(rows) == len(PAGES)
    for i, _, html in PAGES:
        row, payload = rows[f"<urn:page:{i}>" if i else None], (html or "").encode()
        copy = html == LONG and i != 4
        assert row.type == ("revisit" if copy else "response") and row.refers_to == ("<urn:page:4>" if copy else None)
        assert row.payload == (None if copy else payload) and row.payload_length == len(payload)
        assert row.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
    files = {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{folder}/archives").collect()}
    for r in spark.read.json(f"{folder}/index").collect():
        record = gzip.decompress(files[r.archive][r.offset : r.offset + r.length])
        assert record.startswith(b"WARC/1.1") and record.count(f"WARC-Type: {r.type}".encode()) == 1


def test_member_of_a_large_record():
    data = bytes(17 << 20)
    member = warc.gzip_member(data, 1)
    assert member[-1] == 0 and gzip.decompress(member) == data


def test_main_text():
    prose = "The mill stood by the river, and nobody, not even the miller, knew its age. " * 3
    page = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Old &amp; new</h1><p>{prose}<p>Short.<div class="ad">Buy!</div>
    <p>One<br>two&nbsp;<b>th</b>ree</article><section id="comments"><p>{prose}</p></section><footer>(c)</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Old & new", prose.strip(), "Short.", "One two three"])
    plain = f"<body><div><a href=x>Menu</a></div><div class=text><h2>Head</h2><p>{prose}</p><p>{prose}</p></div><div>Links</div></body>"
    assert main_text(plain) == "\n\n".join(["Head", prose.strip(), prose.strip()])


PROSE = "The mill stood by the river, and nobody, not even the miller, knew its age. " * 4


def test_wrappers_named_after_other_parts():
    comment = f'<section id="comments"><p>{PROSE}</p></section>'
    for opening, closing in [
        ('<div class="layout has-sidebar"><article>', "</article><div class=sidebar><p>About us, and more.</p></div></div>"),
        ('<div class="site no-sidebar"><main>', "</main></div>"), ("<form action=x><article>", "</article></form>"),
        ('<div class="post has-comments"><article>', f"</article>{comment}</div>"), ('<div class="page no-sidebar">', "</div>"),
        ('<form method="post"><div id=text>', "</div><div class=menu><a href=x>Home</a></div></form>"),
    ]:
        page = f"<body><nav><a href=x>Home</a></nav>{opening}<h1>Mill</h1><p>{PROSE}</p><p>{PROSE}</p>{closing}<footer>(c)</footer></body>"
        assert main_text(page) == "\n\n".join(["Mill", PROSE.strip(), PROSE.strip()]), opening


def test_sections_of_the_article_named_after_other_parts():
    section = lambda name, text: f'<section id="{name}"><h2>{name}</h2><p>{text}</p></section>'
    page = f"""<article><p>{PROSE}</p>{section("related-work", PROSE)}{section("social-history", PROSE)}<div class="share-buttons"><ul>
    <li><a href=x>Send</a><li><a href=y>Print</a></ul></div>{section("comments", PROSE)}<div class=newsletter><p>{PROSE}</p></div></article>"""
    assert main_text(page) == "\n\n".join([PROSE.strip(), "related-work", PROSE.strip(), "social-history", PROSE.strip()])


def test_quotes_outside_values():
    for page in (
        "<p title=it's>One.</p><p>It isn't two.</p>", '<p><a href="x"">One.</a></p><p>It isn\'t <b class="b">two</b>.</p>',
        "<p data-a='a>b' x>One.</p><p title = \"a>'\">It isn't two.</p>", '<p a="x>One.</p><p>It isn\'t two.</p>',
    ):
        assert main_text(f"<article>{page}</article>") == "One.\n\nIt isn't two.", page


def test_short_parts_of_an_undeclared_article():
    prose = "The mill stood by the river, and nobody, not even the miller, knew its age. " * 8
    short = "<ul><li>one</li><li>two</li></ul>", "<table><tr><td>a</td><td>b</td></tr></table>", "<pre>x = 1</pre>", "<h3>End</h3>"
    parts = ["one", "two", "a", "b", "x = 1", "End"]
    for body in (f"<p>{prose}</p>", f"<p>{prose}</p><p>{prose}</p>", f"<div>{prose}</div><div>{prose}</div>"):
        page = f"<body><div class=top><a href=x>Start</a></div><div class=text>{''.join(short)}{body}{''.join(short)}</div><div class=end>Links</div></body>"
        assert main_text(page).split("\n\n") == [*parts, *[prose.strip()] * body.count("</"), *parts]


def test_text_after_a_self_closed_icon():
    icons = '<svg class="a>b"/>', "<svg/>", '<svg><path d="x"/>no text</svg>'
    for icon in icons:
        assert main_text(f"<article><p>One {icon} two.</p><p>Three.</p></article>") == "One two.\n\nThree."


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "no tags"), (4, "<p"), (5, "<" * 20_000), (6, "<div>" * 3000 + "deep"), (7, "</p></div>x"), (8, "<script>never closed")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[2] == texts[8] == "" and texts[3] == "no tags" and texts[6] == "deep" and texts[7] == "x"
