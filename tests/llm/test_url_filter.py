"""Test URL rules and verdict propagation across redirects. All URLs are synthetic."""

from reelspark.llm.jobs import URL_RULES
from reelspark.llm.url_filter import RULES_SCHEMA, apply_url_rules, extract_page_links
from reelspark.sources.tables import create_literal_table
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows


def run_url_filter(spark, urls, rules=URL_RULES, links=()):
    urls = create_literal_table(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        with_conflicting_columns(urls, "own", "verdict"),
        create_literal_table(spark, rules, RULES_SCHEMA),
        create_literal_table(spark, links, "source string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "com"
    expected = [
        (
            "https://M.Example.ORG/en/12?x",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("x://com/de/\n1", "com", "/de/\n1", "com/de/", "block"),
        ("http://tie.net/", "tie.net", "/", "tie.net", "allow"),
        (f"http://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        *[(url, "", "", None, "allow") for url in ("a.com/de/", "", None, None)],
    ]
    edge_case_rules = [("Tie.net", "", "block"), ("tie.net", "", "allow")]
    edge_case_rules += [(None, "/", "block"), ("com", "/", "?")]
    actual_df = run_url_filter(
        spark, [row[0] for row in expected] * 2, URL_RULES * 2 + edge_case_rules
    )
    actual_df = actual_df.select("url", "host", "path", "rule", "verdict", "own")
    assert_rows(actual_df, [(*row, "own") for row in expected] * 2)


def test_block_verdict_propagates_to_aliases_unless_one_is_allowed(spark):
    hops = [f"http://hop.net/{n}" for n in range(30)]
    fan_in_urls = [f"http://fan{n}.net/" for n in range(300)]
    links = [
        *zip(hops, hops[1:]),
        (hops[-1], "http://uncrawled.com/de/"),
        (hops[3], hops[0]),
    ]
    links += [(url, "http://a.com/de/") for url in fan_in_urls]
    links += [(None, hops[0]), ("http://free.net/", "")]
    links += [
        ("http://both.net/", "http://b.com/de/"),
        ("http://b.com/de/", "http://b.org/"),
    ]
    aliases = [hops[0], *fan_in_urls, "https://WWW.hop.net/5/?utm_id=1#a"]
    expected = [(url, "block", "com/de/") for url in aliases]
    expected += [
        ("http://both.net/", "allow", "org/"),
        ("http://b.com/de/", "block", None),
    ]
    unrelated_urls = ["http://free.net/", "http://hop.net/5?page=2", None]
    expected += [(url, "allow", None) for url in unrelated_urls]
    actual_df = run_url_filter(spark, [row[0] for row in expected], links=links)
    assert_rows(actual_df.select("url", "verdict", "alias_rule"), expected)


def test_extracts_canonical_and_meta_refresh_links(spark):
    canonical_tag = '<link rel="canonical" href="{}">'.format
    cases = {
        canonical_tag("https://b.net/?a=1&amp;b=2"): "https://b.net/?a=1&b=2",
        "<LINK HREF='//b.net/x' REL=Canonical>": "http://b.net/x",
        '<link rel="icon" href="/i"><link rel=canonical href=/top>': "http://a.net/top",
        canonical_tag("next"): "http://a.net/one/two/next",
        canonical_tag("./../../../up"): "http://a.net/up",
        canonical_tag("?p=2"): "http://a.net/one/two/page?p=2",
        """<meta content="0; URL='../moved'" http-equiv="Refresh">""": "http://a.net/one/moved",
    }
    link = canonical_tag("/x")
    pages_without_links = [
        f"<!-- {link} -->",
        f"<script>'{link}'</script>",
        canonical_tag(""),
        None,
    ]
    pages_without_links += [
        '<meta http-equiv="refresh" content="30">',
        "canonical " + "<link " * 50_000,
    ]
    rows = [
        ("http://a.net/one/two/page?q", html) for html in [*cases, *pages_without_links]
    ]
    actual_df = extract_page_links(
        create_literal_table(spark, rows, "url string, html string")
    )
    assert_rows(actual_df.select("target"), [(target,) for target in cases.values()])
