"""Secret scanner tests. All credentials are fake."""

import base64
import bz2
import gzip
import lzma
import zlib
from itertools import product

import pytest
import zstandard

from emberline.llm import secret_scan
from emberline.llm.encodings import Decoded
from emberline.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

SECRET = "password=made-up-42"


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(
        "\\" + f"u{ord(character):04x}" for character in text
    ),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "wide": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "invisible": "\N{ZERO WIDTH SPACE}".join,
    "base64": lambda text: encode_base64(text.encode()),
    "mime": lambda text: base64.encodebytes(f"{'.' * 50} {text}".encode())
    .decode()
    .strip(),
    "hex": lambda text: text.encode().hex().upper(),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
}


def test_detects_secret_under_any_two_encoding_layers(spark):
    nestings = [*product([None], ENCODERS), *product(ENCODERS, ENCODERS)]
    encoded = [
        ENCODERS.get(outer, str)(ENCODERS[inner](SECRET)) for outer, inner in nestings
    ]
    rows = collect_sorted_by_id(
        scan_secrets(documents(spark, [f"é😀 ({text}) end" for text in encoded]))
    )
    missed = [
        nesting
        for nesting, text, row in zip(nestings, encoded, rows, strict=True)
        if "assign"
        not in {s.kind for s in row.secrets if 4 <= s.start < s.end <= 4 + len(text)}
    ]
    assert missed == []
    assert [row.redacted for row in rows if find_secrets(row.redacted)] == []


def test_detects_secret_in_deeply_nested_encodings():
    text = SECRET
    for encoding in ["base64", "gzip"] * 10 + ["url"]:
        text = ENCODERS[encoding](text)
    [finding] = find_secrets(text)
    assert finding.layers == "url" + ">base64>gzip>base64" * 10


@pytest.mark.parametrize(
    ("before", "encoded", "after", "layers"),
    [
        ("a%20b?", SECRET, "%20c", ""),
        ("%C3%A9%20", "token%253Dmade%252Dup", "%2520rest", "url>url"),
        (
            "x/" + encode_base64(b"......"),
            encode_base64(b"token=made-up-1"),
            encode_base64(b" ....."),
            "base64",
        ),
        (
            "",
            encode_base64("token=made-up-1".encode("utf-16-le"))[:-1],
            "A",
            "base64>unicode",
        ),
    ],
)
def test_span_covers_only_encoded_secret(before, encoded, after, layers):
    assert find_secrets(before + encoded + after) == [
        ("assign", len(before), len(before + encoded), layers)
    ]


@pytest.mark.parametrize("wrapper", ["base64", "zlib"])
@pytest.mark.parametrize(
    "words", ["Zugangsinformationen\n", "Zugangsinformation\r\ndatenbankverbindung\r\n"]
)
def test_decodes_base64_after_lines_ending_in_long_word(words, wrapper):
    # The password is fake.
    encoded = ENCODERS[wrapper]("password=hunter22")
    [baseline] = find_secrets(encoded)
    assert find_secrets(words + encoded) == [
        (
            "assign",
            len(words) + baseline.start,
            len(words) + baseline.end,
            baseline.layers,
        )
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    def decode_reversed(text, _):
        yield Decoded(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "decodings", decode_reversed)
    assert find_secrets(f"{SECRET} x"[::-1]) == [
        ("assign", 2, 2 + len(SECRET), "mirror")
    ]


def test_reports_decompression_bomb_and_continues_scanning():
    bomb = encode_base64(gzip.compress(b" " * 5_000_000))
    findings = find_secrets(
        f"{bomb} {ENCODERS['gzip'](SECRET)}", max_decoded_chars=100_000
    )
    assert [finding.kind for finding in findings] == ["undecoded", "assign"]


def test_malformed_encodings_and_prose_have_no_findings():
    corrupt_gzip = encode_base64(
        gzip.compress(prose(1).encode())[:12] + b"not deflate at all"
    )
    assert (
        find_secrets(
            f"{prose(2)} 100%zz &#9999999; \\" + f"ud800 {corrupt_gzip} {'Z' * 17}"
        )
        == []
    )


def test_redaction_preserves_surrounding_text_and_other_columns(spark):
    key = "-----BEGIN EC PRIVATE KEY-----\nbm90IGEga2V5\n-----END EC PRIVATE KEY-----"
    texts = [
        f"😀 token={'0a' * 16} and\n{key}.",
        "db://user:made-up@host.example",
        None,
    ]
    rows = collect_sorted_by_id(
        scan_secrets(with_clashing_columns(documents(spark, texts)))
    )
    assert [(row.redacted, row.row) for row in rows] == [
        ("😀 [SECRET] and\n[SECRET].", "mine"),
        ("db[SECRET]host.example", "mine"),
        ("", "mine"),
    ]
