"""PII sanitiser tests. All names, addresses and numbers are fictitious."""

import math

import pytest
from pyspark.sql.functions import lit

from emberline.llm.identifiers import Detector
from emberline.llm.sanitiser import Policy, disclosure_score, sanitise
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

FILLER_TEXT = " " + "so " * 60
CASES = [
    ("Ask Quillon Kazmer at q@x.example today", "Ask [REDACTED] ka* at [EMAIL] today"),
    ("Q@X.example 😀 reaches QUILLON Kazmer", "[EMAIL] 😀 reaches [REDACTED] ka*"),
    ("Kazmer, Quillon: q@x.example", "ka*, [REDACTED]: [EMAIL]"),
    (f"q@x.example{FILLER_TEXT}Quillon Kazmer", f"[EMAIL]{FILLER_TEXT}[REDACTED] ka*"),
    ("Quillon is also a part of a sword", "Quillon is also a part of a sword"),
    *[("Zebedee once wrote from 10.1.2.3", "[REDACTED] " * 4 + "[IP]")] * 4,
    ("Pay 4111-1111-1111-1111, call +44 20 7946 0000.", "Pay [CARD], call [PHONE]."),
    ("+1 (555) 010-0000 4111111111111111.", "[NUMBERS]."),
    ("from 10.9.8.7 4111 1111 1111 1111.", "from [NUMBERS]."),
    ("In 1990 1991 1992 1993 1994 1995", "In 1990 1991 1992 1993 1994 1995"),
    ("10.0.0.1@host.example", "[EMAIL]"),
    ("", ""),
    (None, None),
]


@pytest.fixture(scope="module")
def sanitised(spark):
    texts = [text for text, _ in CASES] + [f"{prose(n)} at today" for n in range(300)]
    return collect_sorted_by_id(
        sanitise(with_clashing_columns(documents(spark, texts)))
    )


def test_redacts_identifiers_and_disclosing_terms(sanitised):
    assert [(row.text, row.sanitised) for row in sanitised[: len(CASES)]] == CASES


def test_identifiers_are_listed_before_terms(sanitised):
    assert [span[:3] for span in sanitised[1].spans] == [
        ("email", 0, 11),
        ("removed", 22, 29),
        ("generalised", 30, 36),
    ]


def test_preserves_clean_documents_and_other_columns(sanitised):
    assert all(
        (row.spans, row.sanitised) == ([], row.text) for row in sanitised[len(CASES) :]
    )
    assert {(row.row, row.term, row.mentions) for row in sanitised} == {("mine",) * 3}


def test_redacts_name_in_shared_contact_boilerplate(spark):
    # The contact details are fictitious.
    texts = [
        f"{prose(n)}{FILLER_TEXT}ask Ysolde at y@x.example{FILLER_TEXT}"
        for n in range(40)
    ]
    clean_texts = [f"{prose(n)} so ask at" for n in range(400)]
    rows = collect_sorted_by_id(sanitise(documents(spark, texts + clean_texts)))
    redacted = [
        text.replace("Ysolde at y@x.example", "[REDACTED] at [EMAIL]") for text in texts
    ]
    assert [row.sanitised for row in rows] == redacted + clean_texts


def test_redacts_term_only_if_it_cooccurs_in_multiple_documents(spark):
    # The names and addresses are fictitious.
    texts = [
        "Ysolde y@x.example hums",
        "Ysolde y@x.example sings",
        "w@x.example whistles",
    ]
    rows = collect_sorted_by_id(
        sanitise(documents(spark, [*texts, *map(prose, range(30))]))
    )
    assert [row.sanitised for row in rows[:3]] == [
        "[REDACTED] [EMAIL] hums",
        "[REDACTED] [EMAIL] sings",
        "[EMAIL] whistles",
    ]


def test_redacts_name_regardless_of_distance_from_identifiers(spark):
    # The messages are fictitious. The email and IP address appear in the same documents.
    texts = [
        f"Ysolde{FILLER_TEXT}{word} ysolde@x.example 10.1.2.3"
        for word in ("hums", "sings", "reads")
    ]
    rows = collect_sorted_by_id(
        sanitise(documents(spark, texts + [f"{prose(n)} so" for n in range(30)]))
    )
    assert rows[0].sanitised == f"[REDACTED]{FILLER_TEXT}hums [EMAIL] [IP]"
    assert all(
        [span.kind for span in row.spans] == ["email", "ip", "removed"]
        for row in rows[:3]
    )


def test_policy_supports_custom_entity_types(spark):
    texts = [f"{word} has gout, takes allopurinol" for word in ("he", "she", "one")]
    texts += [f"{prose(n)} has takes" for n in range(30)]
    policy = Policy(
        [Detector("illness", "gout")], generalise=lambda _: lit("something")
    )
    rows = collect_sorted_by_id(sanitise(documents(spark, texts), policy))
    assert rows[1].sanitised == "she has [ILLNESS], takes something"


def test_disclosure_is_mutual_information_over_information_content(spark):
    counts = [(4, 4, 4, 64), (2, 4, 32, 64), (2, 4, 8, 64), (9, 9, 9, 9)]
    scores = (
        spark.range(1)
        .select(*(disclosure_score(*map(lit, args)) for args in counts))
        .first()
    )
    assert list(scores) == pytest.approx([1, 0, math.log(4) / math.log(16), 0])
