"""Fuzz tests comparing Spark parsing with a Python reference on corrupted synthetic documents."""

import json
import math
import random
import re
from collections import Counter

from emberline import schema
from emberline.operators import messages, responses
from tests.builders import make_df, item, message, make_record, values

NOT_JSON = object()

JSON_FRAGMENTS = [
    *"{}[]\",:\\ \t\n\x00-+.0e'/é",
    "null",
    "true",
    "NaN",
    "\\u00",
    "﻿",
    "//",
]
REPLACEMENT_VALUES = [
    "null",
    "true",
    "0",
    "-0.0",
    "3.0",
    "3.5",
    "1e2",
    "1e30",
    "1e999",
    '""',
    '"3"',
    "[]",
    "{}",
]

MESSAGE = make_record(
    item(totalCount=5, eBLeftCount=1, ebBreached=False, alias="é\n"),
    item(avgPercentiles={"50.0": 0.2, "99.9": 1}, extra=[1]),
)


def generate_corrupted_documents(document, count: int, seed: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = json.dumps(document)
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.5:
                start = rng.choice(
                    [0, len(text), *range(len(text))][: rng.choice([2, 999])]
                )
                end = start + rng.choice([0, 1, 999])
                replacement = rng.choice(["", *JSON_FRAGMENTS])
            else:
                start = rng.choice(
                    [0, *(match.end() for match in re.finditer(r": |\[", text))]
                )
                end = find_value_end(text, start)
                replacement = rng.choice(REPLACEMENT_VALUES)
            text = text[:start] + replacement + text[end:]
        texts.append(text)
    return texts


def find_value_end(text: str, start: int) -> int:
    try:
        return json.JSONDecoder().raw_decode(text, start)[1]
    except ValueError:
        return start


def try_parse_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def matches_type(value, data_type: str) -> bool:
    if value is None or data_type in ("string", "boolean", "object"):
        return (
            value is None
            or type(value)
            is {"string": str, "boolean": bool, "object": dict}[data_type]
        )
    if type(value) not in (int, float) or not math.isfinite(value):
        return False
    limit = 2**31 if data_type == "int" else 2**63
    return data_type == "double" or (value == int(value) and -limit <= value < limit)


def reject_reason(payload) -> str | None:
    if not isinstance(payload, dict):
        return "not_json" if payload is NOT_JSON else "not_object"
    series = (
        [] if payload.get("transactionSeries") is None else payload["transactionSeries"]
    )
    if not isinstance(series, list) or not all(
        isinstance(entry, dict) for entry in series
    ):
        return "bad_series"

    def matches_schema(obj: dict, fields) -> bool:
        return all(
            matches_type(obj.get(field.json_key), field.kind) for field in fields
        )

    has_valid_types = matches_type(payload.get("transactionName"), "string") and all(
        matches_schema(entry, schema.ITEM_FIELDS)
        and matches_type(entry.get("avgPercentiles"), "object")
        and matches_schema(entry.get("avgPercentiles") or {}, schema.PERCENTILE_FIELDS)
        for entry in series
    )
    return None if has_valid_types else "bad_value"


def extract_records(body) -> list:
    if isinstance(body, dict) and body:
        body = next(
            (body[key] for key in ("data", "records", "series") if key in body), [body]
        )
    return body if isinstance(body, list) else []


def test_message_reject_reasons_match_reference(spark):
    texts = generate_corrupted_documents(MESSAGE, 4000, seed=1)
    expected = [reject_reason(try_parse_json(text)) for text in texts]
    assert len(Counter(expected)) == 5 and min(Counter(expected).values()) > 50

    messages_df = make_df(
        spark, [message(n, text) for n, text in enumerate(texts)], schema.MESSAGES
    )
    actual = dict(values(messages.decode_messages(messages_df), "message_id", "reason"))

    assert [
        (text, actual[n]) for n, text in enumerate(texts) if actual[n] != expected[n]
    ] == []


def test_response_records_match_reference(spark):
    texts = generate_corrupted_documents(
        {"series": [1], "data": [MESSAGE, "text", [2.5]]}, 2000, seed=2
    )
    rows = [{"response_id": n, "body": text} for n, text in enumerate(texts)]

    messages_df = responses.keyed_messages(
        responses.parse_envelopes(make_df(spark, rows, schema.RESPONSES))
    )
    actual = [[] for _ in texts]
    for response_id, _, payload in sorted(
        values(messages_df, "response_id", "record_index", "payload")
    ):
        actual[response_id].append(try_parse_json(payload))

    expected = [extract_records(try_parse_json(text)) for text in texts]
    assert [
        (text, actual[n]) for n, text in enumerate(texts) if actual[n] != expected[n]
    ] == []
