import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import queries, queries_sql
from barwright.llm.urls import UrlRule, RuleTrie, classify_urls, parse_rules
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import collect_by_id, get_physical_plan

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
RULES = st.lists(
    st.builds(UrlRule, st.sampled_from(["allow", "block"]), HOSTS, PATHS), max_size=30
)


def brute_force(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best = max(
        matches, key=lambda r: (len(r.host), len(r.path), r.verdict), default=None
    )
    return best and (best.host + best.path, best.verdict)


@given(RULES, st.lists(st.tuples(HOSTS, PATHS), min_size=10))
def test_trie_matches_brute_force(rules, urls):
    trie = RuleTrie(rules)
    assert [trie.longest_match(*url) for url in urls] == [
        brute_force(rules, *url) for url in urls
    ]


def test_classifies_edge_case_urls(spark):
    expected = {
        "HTTP://W.EXAMPLE.net/en/A?b/#c": (
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://me@a.net.:80/": ("me@a.net.:80", "/", None, "allow"),
        f"://a.net/{'x/' * 50_000}": ("a.net", f"/{'x/' * 50_000}", "net/", "block"),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    duplicated_rows = [(url, 1, 1) for url in expected] * 2
    pages = spark.createDataFrame(duplicated_rows, ["url", "rule", "decision"])
    rules = parse_rules(["# a comment", "", *queries.URL_RULES])
    classified = classify_urls(pages, rules)
    rows = classified.select("url", "host", "path", "rule", "verdict").collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.url: row[1:] for row in rows} == expected
    )
    assert "decision" in classified.columns and "Exchange" not in get_physical_plan(
        classified
    )

    strict = collect_by_id(
        classify_urls(pages, rules, default="block", bare_hosts=True), "url"
    )
    assert (
        strict["http://me@a.net.:80/"].rule == "net/"
        and strict[None].verdict == "block"
    )
    assert classify_urls(pages.limit(0), []).count() == 0


def test_rules_sharded_across_tries_match_brute_force(spark):
    lines = [
        "allow b/x/yz",
        "block a.b",
        "allow a.b/x",
        "block b/x",
        "block a.b/x",
        "allow c.b",
    ]
    rules = parse_rules(lines)
    urls = [
        (f"ftp://{host}{path}",)
        for host in ("a.b", "b", "c")
        for path in ("", "/x", "/x/yz")
    ]
    for row in classify_urls(
        spark.createDataFrame(urls, ["url"]), rules, max_trie_size=5
    ).collect():
        assert row[3:] == (brute_force(rules, row.host, row.path) or (None, "allow"))


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="not a URL rule"):
        parse_rules(["deny example.com"])
    with pytest.raises(ValueError, match="not a URL rule"):
        RuleTrie([UrlRule("block", "example.com", "no-slash")])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.URL_VERDICTS, sample_dir)
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
