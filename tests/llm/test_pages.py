"""URL filter and main text of pages, on small invented pages."""

import random

from churnwise.llm.components import connected_components
from churnwise.llm.html import extract_text, main_text, minimum_cut
from churnwise.llm.urls import filter_urls, page_links, url_host, url_path


def test_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1_000 + n, 1_001 + n) for n in range(60)] + [(2_000, 2_001 + n) for n in range(100)]
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    found = connected_components(spark.createDataFrame([*links, (None, 5), (5, 5)], "x long, y long")).collect()
    joined = {n for a, b in links if a != b for n in (a, b)}
    assert dict(map(tuple, found)) == {n: label[n] for n in joined} and len(found) == len(joined)


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    canonical = '<link rel="canonical" href="%s">'
    pages = [
        (1, "http://a.example.com/de/5", ""),
        (2, "http://mirror.example.net/x", canonical % "http://a.example.com/de/5"),
        (3, "https://www.mirror.example.net/x/?p=1", ""),
        (4, "http://b.example.net/y", canonical % "https://c.example.org/en/12"),
        (5, "http://b.example.net/z", canonical % "/y"),
        (6, "http://d.example.net/q", '<meta http-equiv="refresh" content="0; url=http://a.example.com/fr/1">' + canonical % "http://a.example.com/de/5"),
        (7, "http://a.example.com/fr/1", ""),
        (8, None, None), (9, "no address", ""), (10, "http://C.EXAMPLE.org/en/12", ""), (10, "http://C.EXAMPLE.org/en/12", ""),
    ]
    frame = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, component string")
    found = {r.page_id: (r.rule, r.verdict) for r in filter_urls(frame, page_links(frame)).collect()}
    assert found[1] == ("com/de/", "block") and found[7] == ("com/fr/", "allow") and found[10] == ("example.org/en/1", "block")
    assert found[4] == (None, "block") == found[5]
    assert {found[n] for n in (2, 3, 6)} == {(None, "allow")}  # one of their aliases is explicitly allowed
    assert found[8] == found[9] == (None, "allow")
    without = frame.where("page_id not in (6, 7)")
    found = {r.page_id: r.verdict for r in filter_urls(without, page_links(without)).collect()}
    assert found[2] == found[3] == "block"
    assert filter_urls(frame.limit(0), page_links(frame.limit(0))).count() == 0


def test_every_declared_link_is_resolved_as_browsers_do(spark):
    base = "https://a.example/dir/sub/page.html?q=http://b.example/"
    declared = [
        "next", "./next", "../up/", "../../../top", "/root", "//Other.example/x", "https://www.c.example/y.html", "?p=2", "mailto:me@a.example", "login?to=http://d.example/z"
    ]
    html = "".join(f"<link rel=canonical href='{link}'>" for link in declared) + '<meta http-equiv="refresh" content="0; url=moved"><META http-equiv=refresh content="0;url=again">'
    pages = spark.createDataFrame([(base, html), (base, None), (None, html), ("no address", "<link rel=canonical href=x>")], "url string, html string")
    found = {r.target for r in page_links(pages).where("source = '" + base + "'").collect()}
    here = "a.example/dir/sub/"
    assert found == {
        here + "page", here + "next", "a.example/dir/up", "a.example/top", "a.example/root", "other.example/x", "c.example/y", here + "login", here + "moved", here + "again", None
    }


def test_hosts_and_paths_equal_a_plain_reading(spark):
    rng = random.Random(6)
    urls = ["".join(rng.choices(["://", "/", "?", "#", "a", "B.c", "Ü", "\n", ":"], k=rng.randint(0, 9))) for _ in range(500)]

    def plain(url):
        rest = url.partition("://")[2]
        ends = [min([rest.find(c) for c in stops if c in rest], default=len(rest)) for stops in ("/?#", "?#")]
        return "".join(c.lower() if c.isascii() else c for c in rest[: ends[0]]), rest[ends[0] : ends[1]]

    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: (r.host, r.path) for r in frame.select("url", url_host(frame.url).alias("host"), url_path(frame.url).alias("path")).collect()}
    assert found == {u: plain(u) for u in urls}


def test_minimum_cut_equals_the_cheapest_labelling():
    rng = random.Random(9)
    for _ in range(60):
        n = rng.randint(1, 8)
        evidence = [rng.choice([-2.0, -1.0, -0.5, 0.5, 1.0, 3.0]) for _ in range(n)]
        edges = {(a, b): rng.choice([0.25, 0.5, 1.0]) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(labels, evidence=evidence, edges=edges):
            own = sum(-min(0.0, e) if keep else max(0.0, e) for e, keep in zip(evidence, labels, strict=True))
            return own + sum(c for (a, b), c in edges.items() if labels[a] != labels[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(minimum_cut(evidence, edges)) - best) < 1e-9


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var t="</p><p>no";</script></head><body><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div id="cookie-notice">We use cookies</div><article><h1>Title</h1><p>First &amp; <b>only</b><br>line.<p>Second<div class="ad">Buy</div><aside>More</aside><p>Last</p>
    <form><p>Mail</p></form></article><section class="comments"><p>Nice post, thank you for all these words!</p></section><footer>&copy; x</footer>"""
    assert main_text(page) == "Title\n\nFirst & only line.\n\nSecond\n\nLast"
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, page), (4, page), (None, "<p>x y</p>" * 3)], "page_id long, html string")
    found = sorted((r.page_id or 0, r.text) for r in extract_text(frame).collect())
    assert [i for i, _ in found] == [0, 1, 2, 3, 4, 4] and found[1][1] == found[2][1] == "" and found[4] == found[5] == (4, main_text(page))
    assert extract_text(frame.limit(0)).count() == 0
