"""Page operators on small pages made up for the tests."""

import base64
import gzip
import hashlib

import pytest

from fleetlens.llm import main_text
from fleetlens.sources.scratch import Scratch
from fleetlens.llm.url_rules import judge_urls
from fleetlens.llm.warc import read_archives, write_archives

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es", "block")]


def test_url_rules_match_a_plain_search(spark):
    urls = [
        "https://a.example.com/en/x?q=/en/", "http://WWW.Example.com/en/#top", "https://example.com/de/", "https://badexample.com/en/",
        "http://x.net/es", "http://x.net/essay/1", "http://net/en", "ftp://x.org", "no scheme", "", None, "https://example.com",
        "https://example.com?x=/en/", "http://a.b.c.example.com/en/page", "http://a.b.c.example.com/en/page",
    ]
    want = {}
    for url in urls:
        rest = (url or "").partition("://")[2].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[url] = (host, path, *(max(fit)[1:] if fit else (None, "allow")))
    pages = spark.createDataFrame([(url, "mine") for url in urls], "url string, rule string")
    for slices in (1, 5):
        out = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), slices=slices).collect()
        assert len(out) == len(urls)
        assert all((row.host, row.path, row.rule, row.verdict) == want[row.url] for row in out)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {row.verdict for row in judge_urls(pages, none, default="block").collect()} == {"block"}


@pytest.fixture(scope="module")
def archived(spark):
    rows = [(3, "http://a/é", "<p>é</p>"), (1, "http://b", "<p>é</p>"), (2, None, None), (5, "http://c", ""), (4, "http://d", "x" * 200_000),
            (None, "http://e", "<p>é</p>"), (1, "http://b", "<p>é</p>")]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), Scratch(spark, "archives-test"))
    return rows, index


def test_archives_give_back_every_payload(archived):
    rows, index = archived
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload))
                 for r in read_archives(index).collect())
    first = {"<p>é</p>": 1, "": 2, "x" * 200_000: 4}
    want = []
    for page, _, html in rows:
        payload, origin = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = origin != page
        want.append((page or 0, "revisit" if again else "response", origin if again else None, len(payload), digest, None if again else payload))
    assert got == sorted(want, key=lambda row: row[:2])


def test_selected_records_are_read_alone(archived):
    _, index = archived
    assert [row.page_id for row in read_archives(index.filter("page_id = 4"), gap_bytes=0).collect()] == [4]
    row = index.filter("page_id = 5").first()
    with open(row.archive.removeprefix("file://"), "rb") as source:
        source.seek(row.offset)
        assert gzip.decompress(source.read(row.length)).startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")


PAGE = (
    "<html><head><title>no</title><style>p {{}}</style></head><body><nav><ul><li><a href='/'>Home {n}</a><li><a href='/x'>More</a></ul></nav>"
    "<article><h1>Story {n}</h1><p>Some <b>bold</b> text &amp; more \n of it.<p>Another line of story {n}.</p><script>'</p>'</script></article>"
    "<div class='ad'>Buy {n} now</div><footer>&copy; {n}</footer></body></html>"
)


def test_main_text_without_the_rest(spark):
    weights = main_text.train([PAGE.format(n=n) for n in range(60)])
    other = (
        "<body><div class='menu'><a href='/'>Home</a></div><div class='content'><p>The story begins here.</p><p>It goes on for a while.</p></div>"
        "<div class='comments'><p>Nice story</p></div><aside>Other stories</aside></body>"
    )
    rows = [(1, PAGE.format(n=900), "old"), (2, None, "old"), (3, "", "old"), (4, "<p", "old"), (5, other, "old"), (5, other, "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [(row.page_id, row.text) for row in main_text.extract_main_text(pages, weights).collect()]
    story = "The story begins here.\nIt goes on for a while."
    assert sorted(got) == [
        (1, "Story 900\nSome bold text & more of it.\nAnother line of story 900."), (2, ""), (3, ""), (4, ""), (5, story), (5, story)
    ]
    assert main_text.extract_main_text(pages.limit(0), weights).count() == 0


def test_head_without_end_tag():
    head = "<html><head><meta charset='utf-8'><title>no</title>\n<noscript><img src='x'>no</noscript><template><p>no</p></template>"
    for body in ("<body><p>Text", "<p>Text", "<b>Text</b>", "Text", "</head><body><p>Text", "<head><body>Text"):
        assert [text for _, text, _ in main_text.text_blocks(head + body)] == ["Text"]
