"""URL allowlist and blocklist filtering that resolves aliases so they cannot bypass a block."""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    when,
)

from emberline.functions.binding import let
from emberline.llm import urls
from emberline.llm.graph import connected_components
from emberline.operators.skew import choose_join_strategy, join_summary
from emberline.sources.scratch import checkpoint_rows

ALLOW, BLOCK = "allow", "block"

# Takes (df, url_col, output_col) and adds each URL's longest matching rule as `output_col`.
_Matcher = Callable[[DataFrame, str, str], DataFrame]


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    action: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Mark each `(page_id, url, html)` row as allowed or blocked, using only DataFrame operations.

    `rules` is either a policy of up to a few hundred `UrlRule`s, matched without a join, or an
    `(action, host, path)` table of any size, such as a public blocklist. Both give the same verdicts.

    URLs are aliases if they normalize to the same value or are connected by canonical links, meta
    refreshes and `redirects` (the crawler's `url` and `target`). Returns `page_id`, `url`, `host`,
    `path`, the longest matching `rule` (allow wins ties), the connected `component` shared by the
    page's aliases, the `verdict` and its `reason`, in order of precedence:

    - `rule`: a rule matches the page directly, and its action applies.
    - `alias`: the page is allowed if a rule allows any alias, or else blocked if a rule blocks one,
      whether or not that alias was crawled.
    - `default`: no rule matches, so `default` applies.

    Returns one row per input row, even for null or duplicate ids. A URL that is null or lacks `://`
    gets an empty host and path, a null component and the default verdict. Null HTML declares no
    aliases. Extra columns are ignored, and empty input produces an empty result.
    """
    _validate_actions([default])
    add_matching_rule = (
        _table_matcher(rules)
        if isinstance(rules, DataFrame)
        else _policy_matcher(rules)
    )
    url = col("url")
    # Parse the HTML once and drop it before downstream stages.
    targets = urls.extract_declared_aliases(url, col("html")).alias("targets")
    pages = checkpoint_rows(
        pages.select("page_id", url, urls.normalize_url(url).alias("node"), targets)
    )
    links = pages.select(url, explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    edge_cols = urls.normalize_url(url).alias("a"), urls.normalize_url(
        col("target")
    ).alias("b")
    components = checkpoint_rows(connected_components(links.select(*edge_cols)))

    def add_component(df: DataFrame) -> DataFrame:
        labelled_df = join_summary(df, components, ["node"], "left")
        return labelled_df.withColumn("component", coalesce("component", "node"))

    linked_urls = links.select(explode(array("url", "target")).alias("url"))
    all_urls = pages.select(url, "node").union(
        linked_urls.select(url, urls.normalize_url(url))
    )
    action = coalesce("own", "of_normal_form")["action"]
    component_actions = (
        add_component(all_urls)
        .transform(add_matching_rule, "url", "own")
        .transform(add_matching_rule, "node", "of_normal_form")
        .groupBy("component")
        # "allow" sorts before "block", so the minimum gives it precedence.
        .agg(
            F.min(action).alias("inherited"), bool_or(isnull("own")).alias("has_heirs")
        )
        .where("has_heirs AND inherited IS NOT NULL")
    )
    pages_with_actions = join_summary(
        add_component(pages), component_actions, ["component"], "left"
    )
    return add_matching_rule(pages_with_actions, "url", "own").select(
        "page_id",
        "url",
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
        concat("own.host", "own.path").alias("rule"),
        "component",
        coalesce("own.action", "inherited", lit(default)).alias("verdict"),
        when(col("own").isNotNull(), "rule")
        .when(col("inherited").isNotNull(), "alias")
        .otherwise("default")
        .alias("reason"),
    )


def longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the matching `(action, host, path)` rule with the longest host plus path, or null.

    The rules are embedded in the plan as a literal and scanned linearly, which is suitable for
    hundreds of rules.
    """
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    rules_array = from_json(
        lit(
            json.dumps(
                [
                    rule._replace(host=rule.host.lower())._asdict()
                    for rule in sorted_rules
                ]
            )
        ),
        "array<struct<action: string, host: string, path: string>>",
    )

    def find_first_match(url_parts: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            host_matches = url_parts[0].endswith(concat(lit("."), rule["host"]))
            return host_matches & url_parts[1].startswith(rule["path"])

        return get(F.filter(rules_array, matches_url), 0)

    return let(
        array(concat(lit("."), urls.extract_host(url)), urls.extract_path(url)),
        find_first_match,
    )


def _validate_actions(actions: Iterable[str]) -> None:
    if not set(actions) <= {ALLOW, BLOCK}:
        raise ValueError(f"An action is either {ALLOW!r} or {BLOCK!r}")


def _policy_matcher(rules: Sequence[UrlRule]) -> _Matcher:
    _validate_actions(rule.action for rule in rules)
    return lambda df, url_col, output_col: df.withColumn(
        output_col, longest_matching_rule(col(url_col), rules)
    )


def _table_matcher(rules: DataFrame) -> _Matcher:
    """Build a matcher that uses equi-joins, so each URL is joined only to its matching rules.

    For each domain of a URL, look up the distinct path lengths of that domain's rules and generate
    the URL's path prefixes of those lengths. The fan-out is therefore bounded by the URL's path
    length, even for a host with millions of rules. Rules with a null host are ignored, a null path
    defaults to `/`, and rules are deduplicated.
    """
    invalid_rules = rules.where(isnull("action") | ~col("action").isin(ALLOW, BLOCK))
    _validate_actions(row.action for row in invalid_rules.select("action").take(1))
    rules = checkpoint_rows(
        rules.where("host IS NOT NULL")
        .groupBy(lower("host").alias("host"), coalesce("path", lit("/")).alias("path"))
        .agg(F.min("action").alias("action"))
    )
    path_lengths = checkpoint_rows(
        rules.groupBy("host").agg(collect_set(length("path")).alias("lengths"))
    )
    max_labels = path_lengths.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    join_rules = choose_join_strategy(rules)
    join_lengths = choose_join_strategy(path_lengths)
    prefixes_sql = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    longest_rule_sql = (
        "min(struct(-length(host || path), struct(action, host, path) AS rule)).rule"
    )

    def add_matching_rule(df: DataFrame, url_col: str, output_col: str) -> DataFrame:
        url = col(url_col)
        exploded_domain = explode(urls.extract_domains(url, max_labels)).alias("host")
        domains = df.select(url, urls.extract_path(url).alias("path"), exploded_domain)
        candidates = join_lengths(domains, path_lengths, ["host"]).selectExpr(
            url_col, "host", f"explode({prefixes_sql}) AS path"
        )
        matches = join_rules(candidates, rules, ["host", "path"])
        best_matches = (
            matches.groupBy(url_col)
            .agg(expr(longest_rule_sql).alias("rule"))
            .select(url_col, "rule.*")
        )
        matched_rule = when(isnotnull("action"), struct(*UrlRule._fields))
        return join_summary(df, best_matches, [url_col], "left").select(
            *df.columns, matched_rule.alias(output_col)
        )

    return add_matching_rule
