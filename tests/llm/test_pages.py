"""Main texts and derived archive records of made-up pages."""

import gzip
import re

from advertlake.llm.archive import archive_records, derive_archive, derive_from_responses, derived_records, read_records, response_record, write_record
from advertlake.llm.main_text import extract_main_text, page_texts

BODY = [f"Paragraph {i} tells the reader at some length what happened & why it did." for i in range(6)]


def test_marked_article():
    html = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a>Menu</a></ul></nav>"
            "<div class='ad'>Buy now</div><article><header><h1>Heading &amp; more</h1></header><p><b>Bold  start.<br><p>" + BODY[0].replace("&", "&amp;") +
            "<div class=\"share-buttons\">Share this</div><p>a&nbsp;b<form><p>Your mail</p><input></form><section id=comments><p>First!</p></section></article>"
            "<footer>&copy; Owner</footer></body></html>")
    assert extract_main_text(html) == f"Heading & more\nBold start.\n{BODY[0]}\na b"


def test_wrappers_named_like_surroundings():
    text = "".join(f"<p>{p}</p>" for p in BODY[1:])
    want = "\n".join(BODY[1:])
    aside = "<div class='sidebar'><p>Other news</p></div>"
    for name in ("content has-sidebar", "no-sidebar", "container sticky-header", "elementor-widget-container"):
        assert extract_main_text(f"<body><div class='{name}'><article>{text}</article>{aside}</div></body>") == want
        assert extract_main_text(f"<article><div class='{name}'>{text}</div>{aside}</article>") == want
        assert extract_main_text(f"<body><div class='{name}'>{text}{aside}</div></body>") == want
    assert extract_main_text(f"<form action='/'><input><article>{text}</article></form>") == want
    widgets = "".join(f"<div class='elementor-widget text-{i}'><p>{p}</p></div>" for i, p in enumerate(BODY[1:]))
    assert extract_main_text(f"<article>{widgets}</article>") == want


def test_surroundings_longer_than_the_article():
    text, long = f"<p>{BODY[1]}</p>", "<p>Somebody else wrote this.</p>" * 40
    assert extract_main_text(f"<article>{text}<section id='comments'>{long}</section></article>") == BODY[1]
    assert extract_main_text(f"<div>{text * 9}</div><div class='sidebar'><article>Teaser</article></div>") == "\n".join([BODY[1]] * 9)


def test_comments_go_whatever_their_length():
    text, comment = f"<p>{BODY[1]}</p>", "<div><p>Somebody else wrote this.</p></div>"
    for name in ("js-comments-42", "comments", "post-comment-list", "disqus_thread replies"):
        for count in (1, 200):
            assert extract_main_text(f"<article>{text}<div class='{name}'>{comment * count}</div></article>") == BODY[1]
    for name in ("single comments-open", "has-comments", "no-comments"):
        assert extract_main_text(f"<body class='{name}'><div class='{name}'><article>{text}</article></div></body>") == BODY[1]
        assert extract_main_text(f"<article><div class='{name}'>{text}</div><p>End</p></article>") == f"{BODY[1]}\nEnd"


def test_the_article_keeps_what_belongs_to_it():
    html = ("<article><p class='byline'>By A</p><p>Let <math><mi>x</mi></math> be.</p><p class='share price'>It rose.</p><p class='related'>So did B.</p>"
            "<pre>a = 1 <span class='hljs-comment'># one</span></pre><p class='ad'>Buy</p><p class='cookie-notice'>We use</p></article>")
    assert extract_main_text(html) == "By A\nLet x be.\nIt rose.\nSo did B.\na = 1 # one"


def test_end_tags_left_out():
    assert extract_main_text("<article><p class=ad>Buy<p>Text one<ul><li class=share>Share<li>Text two</ul>Text three</article>") == "Text one\nText two\nText three"
    assert extract_main_text("<article><table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table></article>") == "Cell\nNext"


def test_unmarked_page_by_ratio():
    menu = "".join(f"<li><a href='/{i}'><span>Link {i}</span></a></li>" for i in range(12))
    html = f"<body><ul>{menu}</ul><h1>A title of usual length here</h1>" + "".join(f"<p>{p}</p>" for p in BODY) + f"<ul>{menu}</ul></body>"
    got = extract_main_text(html).split("\n")
    assert [x for x in got if x in BODY] == BODY and sum(x.startswith("Link") for x in got) <= 4


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "plain text only", "x"), (4, "u", "<p>" * 3000 + "deep", "x"),
            (5, "u", "<article>" + "<p>long text here " * 30_000, "x"), (None, "u", "<script>never closed", "x"), (3, "u", "plain text only", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r["page_id"], r["text"][:20]) for r in page_texts(df).collect()]
    assert sorted(got, key=str) == sorted([(1, ""), (2, ""), (3, "plain text only"), (4, "deep"), (5, "long text here\nlong t"[:20]), (None, ""),
                                           (3, "plain text only")], key=str)
    assert page_texts(df.limit(0)).count() == 0
    assert derive_archive(df).count() == 14 and derive_archive(df.limit(0)).count() == 0


def test_archive_round_trip(spark):
    html = "<article><p>Grüße aus dem Text</p></article>"
    df = spark.createDataFrame([(7, "https://example.org/a b", html)], "page_id long, url string, html string")
    rows = {r["record_type"]: r for r in derive_archive(df, "2024-05-01T00:00:00Z").collect()}
    response = response_record("7", "https://example.org/a b", "2024-05-01T00:00:00Z", html.encode())
    file = b"".join(write_record(r) for r in (response, *derived_records(response)))
    back = list(read_records(file))
    assert back == [response, *derived_records(response)]
    assert [write_record(r) for r in back[1:]] == [bytes(rows[k]["warc"]) for k in ("metadata", "conversion")]
    for headers, block in back[1:]:
        assert headers["WARC-Refers-To"] == response[0]["WARC-Record-ID"] and headers["WARC-Target-URI"] == "https://example.org/a b"
    assert back[2][1].decode() == "Grüße aus dem Text" == rows["conversion"]["content"]
    assert f"source-payload-digest: {response[0]['WARC-Payload-Digest']}\r\n" in back[1][1].decode()
    assert re.search(rb"Content-Length: \d+\r\n\r\n", gzip.decompress(file))


def test_archive_files_keep_their_headers(spark, tmp_path):
    # Made-up crawl: one response in another character set and without digests, and a record that is no response.
    block = "HTTP/1.1 203 OK\r\nServer: x\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<article><p>Größe</p></article>".encode("latin-1")
    own = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2024-05-01T00:00:00Z", "WARC-Target-URI": "https://example.org/"}
    other = response_record("2", "https://example.org/2", "2024-05-02T00:00:00Z", b"<article>Two</article>")
    (tmp_path / "a.warc.gz").write_bytes(write_record(({"WARC-Type": "warcinfo"}, b"software: x")) + write_record((own, block)))
    (tmp_path / "b.warc.gz").write_bytes(write_record(other))
    records = archive_records(spark, str(tmp_path))
    assert records.count() == 3
    rows = {(r["refers_to"], r["record_type"]): r for r in derive_from_responses(records).collect()}
    assert len(rows) == 4 and rows["<urn:uuid:1>", "conversion"]["content"] == "Größe"
    notes = rows["<urn:uuid:1>", "metadata"]["content"]
    assert "http-status: HTTP/1.1 203 OK\r\n" in notes and "http-header: Server: x\r\n" in notes
    assert rows[other[0]["WARC-Record-ID"], "conversion"]["payload_digest"] == other[0]["WARC-Payload-Digest"]
