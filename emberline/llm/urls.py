"""Column expressions for parsing and normalizing URLs and extracting URL aliases from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    concat,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from emberline.functions.binding import let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(utm_\w*|gclid|fbclid|msclkid)(=|$)"
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_HEAD_TAG = r"(?i)<(?:link|meta)\s[^<>]*+>"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if the URL lacks `://`.

    The host is the text between the first `://` and the next `/`, `?` or `#`.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or an empty string without `://`."""
    return _extract_url_part(url, 2)


def extract_domains(url: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most `max_labels` labels."""

    def build_suffixes(labels: Column) -> Column:
        label_counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            label_counts, lambda n: array_join(F.slice(labels, -n, n), ".")
        )

    return let(split(extract_host(url), r"\."), build_suffixes)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; return null if it has no host.

    Ignores differences in scheme, user info, default port, trailing host dot, dot segments,
    tracking parameters and fragment.
    """
    host = regexp_replace(extract_host(url), r"^.*@|\.?(:(80|443)?)?\z", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = concat(lit("http://"), host, _remove_dot_segments(extract_path(url)))
    query = regexp_replace(array_join(query_params, "&"), r"(?s)^(?=.)", "?")
    return when(host != "", concat(base_url, query))


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve `link` against `base_url` to an absolute URL."""
    origin = concat(lit("http://"), _extract_url_part(base_url, 1))
    base_dir = regexp_extract(extract_path(base_url), "(?s)^(.*)/", 1)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("http:"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .when(link.startswith("#"), base_url)
        .otherwise(concat(origin, base_dir, lit("/"), link))
    )


def extract_declared_aliases(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets, ignoring comments and scripts."""

    def extract_target(tag: Column) -> Column:
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"(?i)url\s*=\s*['\"]?([^'\"]*)", 1
        )
        raw_target = when(
            _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            _extract_attribute(tag, "href"),
        ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)
        return replace(
            btrim(raw_target, lit(string.whitespace)), lit("&amp;"), lit("&")
        )

    tags = regexp_extract_all(
        regexp_replace(html, _INERT_MARKUP, ""), lit(_HEAD_TAG), 0
    )
    targets = F.filter(transform(tags, extract_target), lambda link: link != "")
    return transform(targets, lambda link: resolve_link(url, link))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return regexp_replace(value, "^[\"']", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_extract(acc, "(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    def normalize_path(path: Column) -> Column:
        padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
        resolved_path = aggregate(
            split(substr(padded_path, lit(2)), "/"), lit(""), apply_segment
        )
        return (
            when(path == "", "/")
            .when(path.contains("/."), resolved_path)
            .otherwise(path)
        )

    return let(path, normalize_path)
