"""Web pages, archives and vectors. All pages are made up for the tests."""

import time
import gzip
import hashlib

import numpy as np
import pytest

from octaspace.llm import html_text, vector_links, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->
<article><header>By someone</header><h1>Stones &amp; rivers</h1><p>First <b>bold</b>
 part.<br>Second&nbsp;part.<div class="ad">Buy!</div><p>End.</p><section id="comments"><p>I disagree</p></section></article>
<aside>More</aside><footer>&copy; 2026</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Stones & rivers\nFirst bold part.\nSecond part.\nEnd."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p>") == ""
    assert html_text.main_text("<article><p>Cut off <a hr") == "Cut off <a hr"
    body = "<p>" + "long text " * 12
    unmarked = f"<div><a href=1>one</a> <a href=2>two</a></div><div class=menu>x</div>{body}<p>short<div id=footer>f</div>"
    assert html_text.main_text(unmarked) == ("long text " * 12).strip() + "\nshort"


def test_boxes_around_the_text_are_known_by_their_names():
    body = "<p>" + "long text " * 12 + "</p>"
    boxes = ("site-header", "left-sidebar", "top-ad", "reader-comments", "cookie-notice", "ads")
    page = body + "".join(f"<section class='wide {name}'><p>{'boxed words ' * 12}</p></section>" for name in boxes)
    assert html_text.main_text(page) == ("long text " * 12).strip()
    assert html_text.main_text(f"<div class='with-sidebar main-text'>{body}</div>") == ("long text " * 12).strip()


def test_boxes_without_an_end_tag_end_where_html_ends_them():
    for box in ("<img class=banner src=x>", "<hr class='footer-rule'>", "<input id=search>", "<p class=notice>Boxed", "<ul><li class=ad>Boxed<li>Item</ul>", "<p><span class=ad>Boxed</p>"):
        item = "\nItem" if "Item" in box else ""
        assert html_text.main_text(f"<article><p>Before</p>{box}<p>After</p><div>End</div></article>") == f"Before{item}\nAfter\nEnd"
    assert html_text.main_text("<html><head><title>T</title><body><p>No end of the head") == "No end of the head"
    assert html_text.main_text("<article>One <img class=banner src=x>line<table><tr><td class=ad>Boxed<td>Cell</table>End</article>") == "One line\nCell\nEnd"


def test_articles_in_closed_boxes_stay_out():
    main = "<article><p>Main text</p></article>"
    for box in (
        "<div id=comments><article class=comment><p>I disagree</p></article></div>",
        "<aside><article><h3>Teaser</h3></article></aside>",
        "<article class=comment><p>I disagree</p></article>",
        "<aside><ul><li><article>Teaser</article></ul></aside>",
    ):
        assert html_text.main_text(main + box) == html_text.main_text(box + main) == "Main text"
    # Boxes that are never closed, and names or forms around the whole page, hide no article.
    for opening in ("<div class=menu>Menu", "<nav>Menu<div class=ad><article>Teaser</article></div>", "<div class=sidebar-right>"):
        assert html_text.main_text(f"{opening}{main}") == "Main text"
    for frame in ("form", "div class=sidebar-right"):
        assert html_text.main_text(f"<{frame}>{main}</{frame.split()[0]}>") == "Main text"
    assert html_text.main_text("<div class=menu-left><nav>Menu</nav><main>Main text</main></div>") == "Main text"


def test_sections_named_after_their_titles_stay():
    for ident in ("related-work", "social-impact", "search-algorithms", "notice-period", "cookies", "header-files"):
        title = ident.replace("-", " ").capitalize()
        for name in ("section", "div"):
            section = f"<{name} id={ident}><h2>{title}<a href=#{ident}>¶</a></h2><p>{'long text ' * 12}</p></{name}>"
            want = f"{title}¶\n{('long text ' * 12).strip()}"
            assert html_text.main_text(f"<article>{section}</article>") == html_text.main_text(section) == want
        assert html_text.main_text(f"<article><h2 id={ident}>{title}</h2>Text</article>") == f"{title}\nText"
    assert html_text.main_text("<article><section id=related-work><p>Earlier work</section></article>") == "Earlier work"
    for box in ("ad-slot", "share-buttons", "related-posts", "newsletter-box", "comments", "ad-300x250", "reader-comments"):
        assert html_text.main_text(f"<article>Text<div id={box}><h2>{box.replace('-', ' ').capitalize()}</h2>Boxed</div></article>") == "Text"


def test_short_text_between_boxes_stays():
    long, ad = "long text " * 12, "<div class=ad>Buy!</div>"
    want = f"Title\n{long.strip()}\nShort part.\nCell\nThe end."
    body = f"<h1>Title</h1>{ad}<p>{long}</p>{ad}<p>Short part.</p>{ad}<table><tr><td>Cell</table>{ad}<p>The end.</p>"
    around = "<div><div>A site</div></div>" + ad, ad + "<div><p>Made by someone</p><p>In 2026</p></div><div id=footer>f</div>"
    assert html_text.main_text(f"{around[0]}<div>{body}</div>{around[1]}") == want
    assert html_text.main_text(f"<p>{long}</p>{ad}<p>The end.</p><footer>f</footer>") == f"{long.strip()}\nThe end."
    paragraphs = f"<div>{long}</div><div>{long}</div>{ad}<div>The end.</div>"
    assert html_text.main_text(f"<div>{paragraphs}</div>").endswith("\nThe end.")
    assert html_text.main_text(f"<div><p>One.</p>{ad}<p>Two, longer.</p></div>") == "One.\nTwo, longer."


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, PAGE, 0), (1, PAGE, 0), (None, None, 0)], "page_id bigint, html string, text int")
    got = sorted((r["text"] for r in html_text.with_main_text(pages).collect()))
    assert got == ["", *[html_text.main_text(PAGE)] * 2]
    assert html_text.with_main_text(pages.limit(0)).count() == 0


def test_archives_round_trip(spark):
    big, other = "é\r\n\r\nWARC/1.1\r\n" * 100, "x" * 1000
    rows = [(1, "http://a/", big), (7, None, big), (3, "http://b/\r\nX: y", big), (4, "u", other), (5, "u", "x" * 999), (6, "u", "x" * 999), (8, "u", None), (9, "u", ""), (None, "u", big), (7, None, big)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    got = warc.archive_pages(pages, payloads=True).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = []
    for page, _, html in rows:
        body = (html or "").encode()
        revisit = html == big and page != 7
        want.append((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None, None if revisit else body))
    have = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in got]
    assert sorted(have, key=key) == sorted(want, key=key)
    ids = {r["page_id"]: r["record_id"] for r in got}
    assert all(r["refers_to_record"] == ids[7] for r in got if r["record_type"] == "revisit")
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_plain_archives_are_read_too():
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for archive in (info + record, gzip.compress(info) + gzip.compress(record)):
        assert [r["payload"] for r in warc.read_records(archive)] == [b"hi"]


@pytest.mark.parametrize("size", (3, 20))
def test_vector_links_equal_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE_ROWS", 30)
    draw = np.random.default_rng(size)
    base = draw.standard_normal((40, size))
    vectors = np.concatenate([base] + [base[:12] + s * draw.standard_normal((12, size)) for s in (0.05, 0.08, 0.1, 0.12)] + [base[:2], 3 * base[:2]])
    rows = [(i, [float(x) for x in v], i % 2 if i >= 40 else i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * size, 1), (902, [float("nan")] * size, 1), (903, [None] + [1.0] * (size - 1), 1), (904, rows[0][1], None), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(table).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([min([component[i], *component[linked[i]]]) for i in range(len(rows))])
    assert linked.sum() > 20
    for i in range(len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (linked[i].sum(), component[i], component[i] == i)
    for ident, *_ in odd:
        assert (got[ident]["n_links"], got[ident]["component_id"], got[ident]["kept"]) == (0, ident, True)
    assert vector_links.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_are_sent_once_to_a_tile(spark):
    """However many of their blocks are near to those of others."""
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((5, 64)).repeat(40, axis=0) + 0.05 * draw.standard_normal((200, 64))
    table = spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    read = spark.sparkContext.accumulator(0)
    whole = vector_links.whole_groups

    def counted(batches, *args):
        for found in whole(batches, *args):
            read.add(found.num_rows)
            yield found

    vector_links.whole_groups = counted
    try:
        got = vector_links.near_duplicate_vectors(table).collect()
    finally:
        vector_links.whole_groups = whole
    assert read.value == 200
    assert {(r["n_links"], r["component_id"]) for r in got} == {(39, 40 * i) for i in range(5)}


@pytest.mark.parametrize("part", ["<a ", '<a "x ', "<!", "<div <p '"])
def test_many_unclosed_tags(part):
    began = time.monotonic()
    for end in ("", ">there</article>"):
        assert html_text.main_text("<article>hello" + part * (1_000_000 // len(part)) + end).startswith("hello")
    assert time.monotonic() - began < 30
