"""Detect credentials, including those inside nested URL, Unicode, base64 and compression layers."""

import re
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from emberline.llm.encodings import ENCODING_HINT_PATTERN, Span, decodings
from emberline.llm.frames import pack_input_columns, clean_text, unpack_with_results
from emberline.llm.spans import replace_spans

UNDECODED = "undecoded"
MAX_DECODED_CHARS = 32 * 1024**2
_ALLOWED_GROWTH = 16
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "layers": pa.string(),
        }
    )
)


class Signature(NamedTuple):
    """A detection rule for one kind of secret. The pattern must work in both `re` and RE2.

    A match is dropped if its last group (the whole match if none) is shorter than `min_length`.
    """

    kind: str
    pattern: str
    min_length: int = 1


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}"),
    Signature("hex", "[0-9a-f]{24,}"),
    Signature("github", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Signature("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Signature("bearer", r"Bearer\x20([A-Za-z0-9._~+/=-]+)", min_length=20),
    Signature("url_password", r"://[^\s/:@]+:([^\s/@]+)@", min_length=6),
    Signature(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*-----)?",
    ),
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    layers: str


class Layer(NamedTuple):
    """One decoding step, linked through `parent` to the steps that preceded it."""

    encoding: str
    locate: Callable[[int, int], Span]
    parent: "Layer | None"


def scan_secrets(
    documents: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    max_decoded_chars: int = MAX_DECODED_CHARS,
) -> DataFrame:
    """Add the `secrets` that `find_secrets` detects in `text` and the `redacted` text.

    Rows are scanned independently, without a shuffle, so duplicates are preserved and ids may be
    null. Null or empty text has no secrets and is redacted to an empty string. Long texts are not
    truncated. Other columns are preserved unless an output column has the same name.
    """
    prefilter_pattern = "|".join(
        [ENCODING_HINT_PATTERN, *(signature.pattern for signature in signatures)]
    )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        # Prefilter with one combined regex so most texts are never converted to Python strings.
        findings = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern)):
            findings[row] = find_secrets(
                texts[row].as_py(), signatures, max_decoded_chars
            )
        return pa.array(findings, _FINDINGS_TYPE)

    scanned = pack_input_columns(documents, secrets=find_secrets_udf(clean_text()))
    redacted = replace_spans(
        clean_text("row.text"), col("secrets"), lambda _: lit("[SECRET]")
    )
    return unpack_with_results(scanned, "secrets", redacted.alias("redacted"))


def find_secrets(
    text: str,
    signatures: Sequence[Signature] = SIGNATURES,
    max_decoded_chars: int = MAX_DECODED_CHARS,
) -> list[Finding]:
    """Return the secrets in `text`, sorted by start offset and then by signature order.

    The text and its decodings are scanned breadth-first until no new content appears. Content
    already seen for the same source span is skipped, which prevents cycles. Spans refer to the
    original text, and `layers` lists the shortest chain of decodings that exposed the secret.

    Decoded output is limited to 16 times the text length plus `max_decoded_chars`. Content over
    that budget, such as a decompression bomb, is reported as `undecoded`, never treated as clean.
    """
    decode_budget = max_decoded_chars + _ALLOWED_GROWTH * len(text)
    seen = {(0, len(text), _digest(text))}
    worklist = deque([(text, None)])
    findings: dict[tuple, Finding] = {}
    while worklist:
        content, layer = worklist.popleft()
        for kind, pattern, min_length in signatures:
            for match in re.finditer(pattern, content, re.ASCII):
                if len(match[match.lastindex or 0]) >= min_length:
                    finding = _trace_to_source(kind, match.span(), layer)
                    findings.setdefault(finding[:3], finding)
        for encoding, decoded, locate in decodings(content, decode_budget + 1):
            if not decoded:
                continue
            child_layer = Layer(encoding, locate, layer)
            layer_finding = _trace_to_source(UNDECODED, (0, len(decoded)), child_layer)
            if (
                dedup_key := (layer_finding.start, layer_finding.end, _digest(decoded))
            ) in seen:
                continue
            seen.add(dedup_key)
            if len(decoded) > decode_budget:
                findings.setdefault(layer_finding[:3], layer_finding)
            else:
                decode_budget -= len(decoded)
                worklist.append((decoded, child_layer))
    kinds = [*(signature.kind for signature in signatures), UNDECODED]
    return sorted(
        findings.values(), key=lambda f: (f.start, kinds.index(f.kind), f.end)
    )


def _trace_to_source(kind: str, span: Span, layer: Layer | None) -> Finding:
    """Build a finding by mapping a span in a decoded layer back to the original document."""
    encodings = []
    while layer is not None:
        span = layer.locate(*span)
        encodings.append(layer.encoding)
        layer = layer.parent
    return Finding(kind, *span, ">".join(reversed(encodings)))


def _digest(text: str) -> int:
    return xxhash.xxh3_128_intdigest(text.encode("utf-8", "surrogatepass"))
