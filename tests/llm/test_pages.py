"""Archives and address rules on small tables of made-up pages."""

import collections
import hashlib

from armwise.llm import url_filters, warc
from armwise.llm.components import connected_components


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "<p>größer</p>" * 200_000
    rows = [(1, "http://a.org/ x\r\ny", "b" * 100), (2, None, "b" * 100), (3, "http://a.org/", "short"), (4, "u", "short"),
            (5, "http://b.org/", None), (6, "http://c.org/", long), (7, "http://d.org/", long), (None, "http://e.org/", "b" * 100),
            (8, "http://f.org/", "\r\n\r\nWARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    chunks = warc.read_archives(warc.write_archives(pages, f"{tmp_path}/archives"))
    data, last = collections.defaultdict(dict), {}
    for r in chunks.collect():
        data[r["page_id"]][r["chunk"]] = bytes(r["data"])
        if r["last"]:
            last[r["page_id"]] = r
    first = {2: 1, 7: 6}
    for page, _, html in rows:
        payload = (html or "").encode()
        r = last[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[page]) if page in first else ("response", None))
        whole = b"".join(data[page][k] for k in sorted(data[page]))
        assert whole == (b"" if page in first else payload)
    assert len(data[6]) > 1
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_blocks_reach_aliases_except_allowed_ones(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.com/x/1"), (2, "http://mirror.net/1"), (3, "http://good.org/1"), (4, "http://Far.NET/1?q#f"),
        (5, None), (6, "no address"), (7, "http://sub.bad.com/x/2"), (8, "http://notbad.com/x/1"), (2, "http://mirror.net/1"),
    ], "page_id long, url string")
    aliases = spark.createDataFrame([
        ("http://mirror.net/1", "http://bad.com/x/1"), ("http://good.org/1", "http://mirror.net/1"),
        ("http://Far.NET/1?q#f", "http://good.org/1"), (None, "http://bad.com/x/1")], "source string, target string")
    rules = [("bad.com", "/x/", "block"), ("com", "/", "allow"), ("good.org", "/", "allow")]
    got = url_filters.judge(pages, rules, aliases).collect()
    assert len(got) == 9
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in got}
    assert verdicts == {1: ("bad.com/x/", "block"), 2: (None, "block"), 3: ("good.org/", "allow"), 4: (None, "block"),
                        5: (None, "allow"), 6: (None, "allow"), 7: ("bad.com/x/", "block"), 8: ("com/", "allow")}
    assert {r["page_id"]: (r["host"], r["path"]) for r in got}[4] == ("far.net", "/1")


def test_canonical_links_and_refreshes_are_read(spark):
    pages = spark.createDataFrame([("http://a/", '<link rel="canonical" href="http://b/">'), ("http://c/", None),
                                   ("http://d/", '<META http-equiv="refresh" content="0; url=http://e/">')], "url string, html string")
    assert {tuple(r) for r in url_filters.page_links(pages).collect()} == {("http://a/", "http://b/"), ("http://d/", "http://e/")}


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (None, 3), (101, 100)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert len(got) == 91
