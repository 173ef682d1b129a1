"""Url verdicts and archive records of small made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest

from ovalrank.llm.url_filter import PAGE_RULES, judge_urls, split_name, with_words
from ovalrank.llm.warc_derivatives import build_derivatives, derive

URLS = [("http://a.EXAMPLE.org/en/7?x", "a.example.org", "/en/7", "org/"), ("x://example.org/es/", "example.org", "/es/", "example.org/es/"),
        ("x://m.example.org/en/12", "m.example.org", "/en/12", "example.org/en/1"), ("x://a.com/fr/1#t", "a.com", "/fr/1", "com/fr/"),
        ("x://a.com/de/1", "a.com", "/de/1", "com/de/"), ("x://org", "org", "", None), ("x://acom/fr/", "acom", "/fr/", None),
        (None, "", "", None), ("a.org/x", "", "", None), ("x://u://v.org/", "u:", "//v.org/", None),
        ("x://free-casinobets.net/a", "free-casinobets.net", "/a", None), ("x://gardennews.net/a", "gardennews.net", "/a", None)]


def test_rules_and_words_judge_urls(spark):
    text = "<p>casino bets free garden news</p>" * 5
    more = [(100 + i, f"x://{w}.net/a", text, "") for i, w in enumerate(["casinobets", "garden", "news", "gardennews"] * 5)]
    pages = spark.createDataFrame([(i, u[0], None if i == 3 else text, "") for i, u in enumerate(URLS)] + more, "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in judge_urls(pages, PAGE_RULES).collect()}
    assert len(got) == len(URLS) + len(more)
    for i, (_, host, path, rule) in enumerate(URLS):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        if rule:
            assert got[i].verdict == next(v for v, r in PAGE_RULES if r == rule)
    assert (got[10].verdict, got[11].verdict) == ("block", "allow")
    assert judge_urls(pages.limit(0), PAGE_RULES).count() == 0


def test_blocked_words_count_in_paths_and_when_no_page_has_them(spark):
    text = "<p>" + "po rn via gra cheap garden news " * 50 + "</p>"
    urls = [f"x://{w}{i}.net/{p}" for i in range(8) for w, p in [("garden", "casino/1"), ("cheap-viagra", "a"), ("cheapporn", "a")]]
    urls += [f"x://news{i}.net/a" for i in range(24)]
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, []).collect()}
    assert [got[i] for i in range(len(urls))] == ["block"] * 24 + ["allow"] * 24


def test_added_words_are_found_whole():
    scores = with_words({"po": -1.0, "rn": -1.0, "leads": -4.0, "rare": -9.0}, ("porn", "ads"))
    assert split_name("porn", scores) == ["porn"] and split_name("rareporn", scores) == ["rare", "porn"]
    assert split_name("leads", scores) == ["leads"] and split_name("ads", with_words({}, ("ads",))) == ["ads"]


def test_names_split_into_their_likeliest_words():
    scores = {"free": -2.0, "bets": -3.0, "be": -2.0, "freebe": -9.0}
    assert split_name("freebets", scores) == ["free", "bets"] and split_name("", scores) == [] and split_name("zq", {}) == ["z", "q"]


def test_derivatives_refer_to_their_source(spark):
    page = "<html><head><title>t</title></head><body><script>var x='</p>'</script><p>One &amp; two<p>three</body></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Id: 7\r\n\r\n{page}".encode()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://a/\r\nContent-Length: {len(http)}\r\n\r\n".encode()
    records = [head + http + b"\r\n\r\n", None, b"", b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 0\r\n\r\n", b"junk"]
    rows = build_derivatives(spark.createDataFrame([(r, "x") for r in records], "record binary, content string")).collect()
    about, text = sorted(rows, key=lambda r: r.record_type, reverse=True)
    assert len(rows) == 2 and text.record_type == "conversion" and {r.refers_to for r in rows} == {"<urn:a>"}
    assert text.content == "One & two\nthree" and "source-x-id: 7" in about.content
    assert about.source_digest == "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    fields, _, block = text.record.partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:a>" in fields and f"Content-Length: {len(text.content)}".encode() in fields and block == b"One & two\nthree\r\n\r\n"


PAGE = b"<p>One</p><p>" + b"two " * 300 + b"</p>"


def response(http: bytes, body: bytes, warc: bytes = b"") -> bytes:
    """A made-up response record."""
    block = b"HTTP/1.1 203 Changed\r\n" + http + b"\r\n" + body
    return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\n" + warc + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def in_chunks(body: bytes) -> bytes:
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(body[i:i + 50]), body[i:i + 50]) for i in range(0, len(body), 50)) + b"0\r\n\r\n"


def test_all_source_fields_and_digests_are_kept():
    http = b"Set-Cookie: a=1\r\nSet-Cookie: b=2\r\nLink: <x>,\r\n <y>\r\nX-Name: caf\xe9\r\n"
    about = derive(response(http, PAGE, b"WARC-Block-Digest: sha1:B\r\nWARC-Payload-Digest: sha1:P\r\nWARC-IP-Address: 10.0.0.1\r\n"))[0]
    lines = about[7].split("\r\n")
    for line in ("source-set-cookie: a=1", "source-set-cookie: b=2", "source-link: <x>, <y>", "source-x-name: café", "source-status-line: HTTP/1.1 203 Changed",
                 "source-block-digest: sha1:B", "source-payload-digest: sha1:P", "source-warc-ip-address: 10.0.0.1"):
        assert line in lines


@pytest.mark.parametrize("http, body", [
    (b"Transfer-Encoding: chunked\r\n", in_chunks(PAGE)), (b"Transfer-Encoding: chunked\r\n", PAGE),
    (b"Content-Encoding: gzip\r\n", gzip.compress(PAGE[:100]) + gzip.compress(PAGE[100:])), (b"Content-Encoding: gzip\r\n", PAGE),
    (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n", in_chunks(gzip.compress(PAGE))),
    (b"Content-Encoding: deflate\r\n", zlib.compress(PAGE)), (b"Content-Encoding: deflate\r\n", zlib.compress(PAGE, wbits=-15)),
    (b"Content-Encoding: br\r\n", pa.compress(PAGE, "brotli", asbytes=True)), (b"Content-Encoding: zstd\r\n", pa.compress(PAGE, "zstd", asbytes=True))])
def test_text_is_taken_from_the_decoded_body(http, body):
    assert derive(response(http, body))[1][7] == "One\n" + " ".join(["two"] * 300)


def test_naive_bayes_blocks_only_names_with_blocked_words(spark):
    """Made-up hosts join a few dozen words; a third of them have one of the blocked words."""
    import random

    rng = random.Random(1)
    plain = ["garden", "news", "music", "travel", "river", "stone", "paper", "north", "light", "market", "summer", "bridge"]
    names = ["-".join(["".join(rng.sample(plain, 2)), rng.choice(["casino", "pills", *["shop"] * 4])]) for _ in range(400)]
    text = "<p>" + " ".join(plain * 3 + ["casino", "pills", "shop"]) + "</p>"
    pages = spark.createDataFrame([(i, f"x://m.{n}.example.com/en/{i}", text) for i, n in enumerate(names)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, PAGE_RULES).collect()}
    assert [got[i] for i in range(len(names))] == ["block" if "casino" in n or "pills" in n else "allow" for n in names]
