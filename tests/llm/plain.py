"""Plain Python reference implementations of each query, independent of the library code."""

import os
import re
import struct
import zlib
from collections import defaultdict
from fractions import Fraction
from functools import cache
from hashlib import sha256
from itertools import combinations
from math import floor, isfinite

from tokenizers import Tokenizer

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
URL_RULES = {"example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URL_RULES |= {"net/": "block"}


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@cache
def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(nodes, links) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component = {node: {node} for node in nodes}
    for src, dst in links:
        if component[src] is not component[dst]:
            component[src] |= component[dst]
            component.update(dict.fromkeys(component[dst], component[src]))
    return component


def license_findings(tables):
    for doc_id, text, *_ in tables["documents"]:
        words = re.findall(WORD, ascii_lower(text))
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        yield doc_id, len(words), *match_stats, ",".join(sorted(set(matches.values())))


def url_verdicts(tables):
    for page_id, url, _ in tables["pages"]:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        matching_rules = (
            rule
            for rule in URL_RULES
            if f".{ascii_lower(host)}".endswith("." + rule.partition("/")[0])
            and (slash + path).startswith(rule[rule.index("/") :])
        )
        yield page_id, ascii_lower(host), slash + path, next(matching_rules, None)


def stored_tokens(tables):
    for doc_id, text, *_ in tables["documents"]:
        ids = [*token_ids(text), 1]
        yield doc_id, len(ids), zlib.crc32(pack_token_ids(ids))


def personal_data(tables):
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        digits = get_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    for doc_id, text, *_ in tables["documents"]:
        matches = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in detectors.items()
        ]
        yield doc_id, *map(len, matches), digest(",".join(sum(matches, [])))


def secret_findings(tables):
    assign_re = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assign_re, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for doc_id, text, *_ in tables["documents"]:
        matches = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text or "")
                if len(m[group]) >= min_len
            ]
            for kind, pattern, group, min_len in detectors
        ]
        spans = sorted(sum(matches, []), key=lambda span: span[1])
        yield doc_id, *map(len, matches), digest(
            ",".join("{}:{}:{}".format(*s) for s in spans)
        )


def near_duplicate_groups(tables, width=4, threshold=Fraction(85, 100)):
    doc_ids = [row[0] for row in tables["documents"]]
    shingles = []
    for _, text, *_ in tables["documents"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({" ".join(words[start : start + width]) for start in starts})
    links, degree = [], defaultdict(int)
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and overlap >= threshold * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            links.append((i, j))
            degree[i] += 1
            degree[j] += 1
    for row, members in sorted(components(range(len(shingles)), links).items()):
        component_id = min(
            (doc_ids[i] for i in members if doc_ids[i] is not None), default=None
        )
        yield doc_ids[row], len(shingles[row]), component_id, degree[row]


def benchmark_overlap(tables, width=10):
    items_by_ngram = defaultdict(set)
    for item_id, text in tables["benchmark"]:
        words = re.findall(WORD, ascii_lower(text))
        for start in range(max(len(words) - width + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + width])].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text, *_ in tables["documents"]:
        words = re.findall(WORD, ascii_lower(text))
        hit_positions = set()
        items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    items |= matched_ids - {None}
        items_digest = digest(",".join(sorted(map(str, items))))
        yield doc_id, len(words), len(hit_positions), len(items), items_digest, bool(
            hit_positions
        )


def token_digests(tables):
    for doc_id, text, *_ in tables["documents"]:
        ids = token_ids(text)
        decoded = tokenizer().decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(pack_token_ids(ids)).hexdigest(), digest(decoded)


def nearest_vectors(tables):
    vectors = [
        (vec_id, [floor(1024 * x) for x in vector])
        for vec_id, vector, *_ in tables["embeddings"]
        if vector is not None and all(x is not None and isfinite(x) for x in vector)
    ]
    return top_k([row for row in vectors if row[0] % 100 == 0], vectors, 10)


def top_k(queries, corpus, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score
