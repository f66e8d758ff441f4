"""Finding licence statements with ordered signature rules, in DataFrame functions alone.

A text is reduced to its lower-cased words, so that line breaks, comment marks and punctuation do
not matter. One pass over the words finds the keywords among them, and only rules whose keywords
are all present are run. Nothing is shuffled.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from emberline.functions.binding import let
from emberline.llm.frames import pack_input_columns, clean_text, unpack_with_results
from emberline.llm.license_rules import RULES, Rule, EvidenceTier
from emberline.llm.spans import match_spans

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = (
    "array<struct<label: string, priority: int, confidence: double, keywords: array<string>,"
    " pattern: string, rule: int>>"
)
_DETECTIONS_TYPE = (
    "array<struct<start: int, end: int, label: string, priority: int, confidence: double,"
    " rule: int>>"
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the licences that each `text` names or quotes.

    - `n_words`: words are runs of ASCII letters, digits and non-ASCII characters.
    - `detections`: what remains of the rules' matches, by position, each with its `start` and `end`
      in words, `label`, `priority`, `confidence` and the number of its `rule`. A match gives way to
      any that overlaps it with a higher priority, or contains it with the same. Of two equal ones,
      that of the earlier rule stays.
    - `mentions`: every match of a `Tier.MENTION` rule, whether or not it gave way.
    - `labels`: the distinct labels of the detections, sorted.
    - `score`: their greatest confidence, 0 without any.

    Each row is judged alone, so repeated rows stay and ids may be null. A null text counts as
    empty, and long texts are scanned whole. Other columns are kept unless a result has their name.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    # Unicode lower-casing is the faster one. It never moves a word boundary, and at worst it lets
    # a text pass the prefilter in vain.
    rows = pack_input_columns(
        documents, text=clean_text(), words=_extract_words(lower(clean_text()))
    ).select(
        "row",
        "text",
        size("words").cast("long").alias("n_words"),
        array_intersect("words", _table_literal(keywords, "array<string>")).alias(
            "keywords"
        ),
    )
    rarest = sorted({rule.keywords[0] for rule in rules})
    promising = arrays_overlap("keywords", _table_literal(rarest, "array<string>"))
    matches = when(promising, _find_rule_matches(col("text"), col("keywords"), rules))
    rows = rows.select(
        "row",
        "n_words",
        coalesce(matches, array().cast(_DETECTIONS_TYPE)).alias("matches"),
    ).withColumn("detections", _suppress_overlaps(col("matches")))
    return unpack_with_results(
        rows,
        "n_words",
        "detections",
        F.filter("matches", lambda m: m["priority"] == int(EvidenceTier.MENTION)).alias(
            "mentions"
        ),
        sort_array(array_distinct("detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def _extract_words(lowered: Column) -> Column:
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _table_literal(value: list, data_type: str) -> Column:
    """One literal for a whole table, so that the plan does not grow with the number of rules."""
    return from_json(lit(json.dumps(value)), data_type)


def _find_rule_matches(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """All matches of the rules that the keywords let through, sorted by position."""
    table = [
        {
            "label": rule.label,
            "priority": int(rule.tier),
            "confidence": rule.tier.confidence,
            "keywords": rule.keywords,
            "pattern": f" (?:{rule.pattern})(?![^ ])",
            "rule": number,
        }
        for number, rule in enumerate(rules)
    ]
    eligible = F.filter(
        _table_literal(table, _RULE_TYPE),
        lambda rule: forall(
            rule["keywords"], lambda word: array_contains(keywords, word)
        ),
    )

    def count_words(piece: Column) -> Column:
        return octet_length(piece) - octet_length(replace(piece, lit(" ")))

    def of_rule(spaced: Column, rule: Column) -> Column:
        details = [
            rule[name].alias(name)
            for name in ("label", "priority", "confidence", "rule")
        ]
        return transform(
            match_spans(spaced, rule["pattern"], count_words),
            lambda span: struct(
                span["start"].alias("start"), span["end"].alias("end"), *details
            ),
        )

    def of_all_rules(spaced: Column) -> Column:
        firing = F.filter(eligible, lambda rule: regexp_like(spaced, rule["pattern"]))
        return sort_array(
            flatten(transform(firing, lambda rule: of_rule(spaced, rule)))
        )

    # With one space before each word, a position in words is a count of spaces.
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return let(concat(lit(" "), array_join(_extract_words(lowered), " ")), of_all_rules)


def _suppress_overlaps(matches: Column) -> Column:
    def suppresses(rival: Column, match: Column) -> Column:
        def strength(one: Column) -> Column:
            return array(one["priority"], one["end"] - one["start"], -one["rule"])

        overlaps = (rival["start"] < match["end"]) & (match["start"] < rival["end"])
        contains = (rival["start"] <= match["start"]) & (match["end"] <= rival["end"])
        outranks = overlaps & (rival["priority"] > match["priority"])
        return outranks | (contains & (strength(rival) > strength(match)))

    def within(reach: Column) -> Column:
        def stays(match: Column, index: Column) -> Column:
            near = F.slice(matches, greatest(index + 1 - reach, lit(1)), 2 * reach + 1)
            return ~exists(near, lambda rival: suppresses(rival, match))

        return F.filter(matches, stays)

    # A rule matches at most once per word, so rivals lie this close in the sorted list.
    longest = array_max(transform(matches, lambda match: match["end"] - match["start"]))
    return let(longest * size(array_distinct(matches["rule"])), within)
