import random

from tessella.llm.url_rules import filter_urls


def judged(url, rules):
    """The longest fitting rule, by trying all."""
    host = path = ""
    if url and "://" in url:
        rest = url.partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].partition("#")[0].partition("?")[0]
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_rules_fit_as_if_each_were_tried(spark):
    draw = random.Random(2)
    labels, paths = ["a", "b", "ab", "com", "net"], ["/", "/x", "/x/", "/x/y", "/é"]
    hosts = [".".join(draw.choices(labels, k=n)) for n in (1, 1, 2, 2, 2, 3, 3, 3) for _ in range(4)]
    rules = {(h, draw.choice(paths)): draw.choice(["allow", "block"]) for h in hosts}
    rules = [(v, h, p) for (h, p), v in rules.items()]
    urls = [None, "", "no scheme", "http://", "http://COM?/x", "x://É.com/x#y", "ftp://a.com://b/x", "http://a..com/x", "http://com\n/x"]
    urls += [f"http://{'.'.join(draw.choices(labels, k=draw.randint(1, 5)))}{draw.choice(paths)}{draw.choice(['', 'z', '?q', '/x/y'])}"
             for _ in range(600)]
    urls += ["http://www.a.com/x/y"] * 300
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = filter_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judged(u, rules) for i, u in enumerate(urls)}


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(None, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert [tuple(r) for r in filter_urls(pages, rules, "block").collect()] == [(None, "a.com", "/", None, "block")]
    assert filter_urls(pages.limit(0), rules).count() == 0
