"""All URLs and pages in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from emberline.llm import urls
from emberline.llm.graph import connected_components
from emberline.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.builders import values
from tests.llm import plain
from tests.llm.corpus import collect_sorted_by_id, make_df, with_clashing_columns

RULES = [
    UrlRule(BLOCK, "bad.example"),
    UrlRule(ALLOW, "bad.example", "/open/"),
    UrlRule(BLOCK, "tie.example"),
    UrlRule(ALLOW, "tie.example"),
]
RULE_SCHEMA = "action string, host string, path string"


def canonical_link_tag(target: str) -> str:
    return f'<link href="{target}" REL=canonical>'


def meta_refresh_tag(target: str) -> str:
    return f"<META http-equiv='Refresh' content='0; URL={target}'>"


def test_verdicts_propagate_to_aliases_and_allow_takes_precedence(spark):
    cases = [
        ("http://a.example/1", canonical_link_tag("//b.example/2"), "block alias"),
        (
            "https://b.example:443/2?utm_source=x#top",
            meta_refresh_tag("x/../3"),
            "block alias",
        ),
        ("http://c.example/", canonical_link_tag("http://a.example/1"), "block alias"),
        ("http://user@bad.example.:80/", None, "block alias"),
        (
            "http://d.example/",
            canonical_link_tag("http://bad.example/copy"),
            "allow alias",
        ),
        ("http://bad.example/copy", canonical_link_tag("/open/page"), "block rule"),
        ("http://www.bad.example/open/", canonical_link_tag("/closed"), "allow rule"),
        ("http://tie.example/", None, "allow rule"),
        (
            "http://e.example/",
            f"<!-- {canonical_link_tag('http://bad.example/')} -->",
            "allow default",
        ),
        (
            "http://f.example/",
            '<link rel=icon href="http://bad.example/">',
            "allow default",
        ),
        ("http://g.example/", canonical_link_tag("#self"), "allow default"),
        (None, canonical_link_tag("http://bad.example/"), "allow default"),
    ]
    pages = make_df(spark, "pages", [(n, *case[:2]) for n, case in enumerate(cases)])
    redirects = spark.createDataFrame(
        [
            ("http://b.example/3", "http://bad.example/never-crawled"),
            (None, "http://g.example/"),
        ],
        "url string, target string",
    )
    verdicts = collect_sorted_by_id(
        filter_urls(with_clashing_columns(pages), RULES, redirects)
    )
    assert [f"{row.verdict} {row.reason}" for row in verdicts] == [
        case[2] for case in cases
    ]
    assert (
        verdicts[0].component
        == verdicts[1].component
        == verdicts[2].component
        != verdicts[3].component
    )


def test_rules_dataframe_and_rules_list_give_same_verdicts(spark):
    rules = [
        *RULES,
        *RULES,
        UrlRule(BLOCK, "Upper.Example", ""),
        UrlRule(ALLOW, "example", "/é/"),
    ]
    rules += [
        UrlRule(BLOCK, "hub.example", f"/user/{user_id}")
        for user_id in range(0, 600, 3)
    ]
    hosts = [
        "bad.example",
        "a.b.BAD.example",
        "notbad.example",
        "tie.example",
        "upper.example",
    ]
    paths = ["", "/", "/open", "/open/x?y", "/é/", "/user/30", "/user/31", "/user/41"]
    page_urls = [
        f"http://{host}{path}" for host in [*hosts, "hub.example"] for path in paths
    ]
    page_urls += [
        None,
        "",
        "no-scheme",
        "http://",
        "http://user@bad.example.:80/",
        page_urls[1],
    ]
    rows = [(n, url, None) for n, url in enumerate(page_urls)]
    rows.append(
        (
            len(rows),
            "http://mirror.test/",
            canonical_link_tag("http://hub.example/user/597"),
        )
    )
    pages = make_df(spark, "pages", rows)
    rules_with_nulls = [(BLOCK, None, "/"), (BLOCK, "bad.example", None)]
    verdicts = collect_sorted_by_id(
        filter_urls(
            pages, spark.createDataFrame([*rules, *rules_with_nulls], RULE_SCHEMA)
        )
    )
    assert verdicts == collect_sorted_by_id(filter_urls(pages, rules))
    assert (verdicts[-1].verdict, verdicts[-1].reason) == (BLOCK, "alias")


def test_rejects_unknown_action(spark):
    invalid_rules = [UrlRule("deny", "example")]
    for rules in (invalid_rules, spark.createDataFrame(invalid_rules, RULE_SCHEMA)):
        with pytest.raises(ValueError, match="action"):
            filter_urls(make_df(spark, "pages", []), rules)


def test_normalize_url(spark):
    cases = {
        "HTTPS://Host.Example": "http://host.example/",
        "http://h.example:8080/a/./b/../C/..?x=1&gclid=2&&y#z": "http://h.example:8080/a/?x=1&y",
        "http://h.example/../.well-known//x": "http://h.example/.well-known//x",
        "mailto:nobody": None,
    }
    df = spark.createDataFrame([[url] for url in cases], "url string")
    assert dict(df.select("url", urls.normalize_url(col("url"))).collect()) == cases


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(1000, 9000), 30)
    pairs = [*zip(chain, chain[1:], strict=False), *((0, n) for n in range(1, 200))]
    pairs += [(500, 501), (501, 502), (502, 500), (501, 500)]
    edges = spark.createDataFrame(
        [*pairs, (700, 700), (701, None)], "a int, b int"
    ).coalesce(2)
    labels = dict(values(connected_components(edges), "node", "component"))
    expected = plain.components({node for pair in pairs for node in pair}, pairs)
    assert {
        n: {m for m in labels if labels[m] == labels[n]} for n in labels
    } == expected
