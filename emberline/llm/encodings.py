"""Decoders for encodings that can hide a secret, with offset mappings back to the encoded text.

Decoded bytes are stored as Latin-1 text, so offsets stay exact and all decoders use the same type.
"""

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

Span = tuple[int, int]


class Decoded(NamedTuple):
    """Decoded text, where `locate(start, end)` maps a decoded span to its encoded source span."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


_INVISIBLE_CHARS = (
    "\N{NULL}\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
_STYLED_CHARS = (
    "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"
    "\N{MATHEMATICAL BOLD CAPITAL A}-\N{MATHEMATICAL MONOSPACE DIGIT NINE}"
)
_PERCENT_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_UNICODE_ESCAPE = re.compile(
    r"""\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\["'/\\nr]"""
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon|plus|sol);"
    r"|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}"
    f"|[{_INVISIBLE_CHARS}]+|[{_STYLED_CHARS}]"
)
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"{_BASE64_CHAR}{{16,}}+(?:(?<={_BASE64_CHAR}{{16}})\r?\n{_BASE64_CHAR}++)*+"
)
_HEX = re.compile("[0-9A-Fa-f]{24,}")
_LINE_BREAK = re.compile(r"\r?\n")
_PLAIN_WORDS = re.compile(r"(?:[A-Za-z][a-z]*+(?:\r?\n|$))*")
_PRINTABLE = re.compile(r"(?:[\x20-\x7e]\x00?){12}")
_COMPRESSION_MAGIC = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>^\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "gzip": lambda data, limit: zlib.decompressobj(31).decompress(data, limit),
    "zlib": lambda data, limit: zlib.decompressobj().decompress(data, limit),
    "bzip2": lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    "xz": lambda data, limit: lzma.LZMADecompressor().decompress(data, limit),
    "zstd": lambda data, limit: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(limit),
}

# Vectorised prefilter in RE2 syntax. Matches every text for which `decodings` yields a result.
ENCODING_HINT_PATTERN = "|".join(
    [
        _PERCENT_ESCAPE.pattern,
        _UNICODE_ESCAPE.pattern,
        _HEX.pattern,
        _COMPRESSION_MAGIC.pattern,
        f"{_BASE64_CHAR}{{8}}[A-Z0-9+/_-]|{_BASE64_CHAR}[A-Z0-9+/_-]{_BASE64_CHAR}{{7}}",
        rf"[a-z]{{15}}\r?\n{_BASE64_CHAR}",
    ]
)


def decodings(text: str, max_chars: int) -> Iterator[Decoded]:
    """Yield every single-layer decoding of `text`. Decompression stops after `max_chars`."""
    if _PERCENT_ESCAPE.search(text):
        yield _substitute_with_offsets(
            "url", text, _PERCENT_ESCAPE, lambda escape: chr(int(escape[1:], 16))
        )
    if _UNICODE_ESCAPE.search(text):
        yield _substitute_with_offsets("unicode", text, _UNICODE_ESCAPE, _decode_escape)
    yield from filter(_is_text_or_compressed, _decode_base64(text))
    yield from filter(_is_text_or_compressed, _decode_hex(text))
    yield from _decompress_streams(text, max_chars)


def _substitute_with_offsets(
    encoding: str, text: str, pattern: re.Pattern, replace: Callable[[str], str]
) -> Decoded:
    # `edits` is a flat array of (new end, old start, old end) triples. The first is a sentinel.
    new_starts, edits, length_delta = array("q"), array("q", [0, 0, 0]), 0

    def replace_and_record(match: re.Match) -> str:
        nonlocal length_delta
        replacement = replace(match[0])
        new_starts.append(match.start() + length_delta)
        length_delta += len(replacement) - len(match[0])
        edits.extend((match.end() + length_delta, *match.span()))
        return replacement

    def get_source_span(position: int) -> Span:
        edit_offset = 3 * bisect_right(new_starts, position)
        new_end, old_start, old_end = edits[edit_offset : edit_offset + 3]
        if position < new_end:
            return old_start, old_end
        return old_end + position - new_end, old_end + position - new_end + 1

    def locate(start: int, end: int) -> Span:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    return Decoded(encoding, pattern.sub(replace_and_record, text), locate)


def _decode_escape(escape: str) -> str:
    if escape[0] == "\\":
        if len(escape) > 2:
            return chr(int(escape[2:], 16))
        return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] in _INVISIBLE_CHARS:
        return ""
    if len(escape) > 1:
        return escape.encode("latin-1").decode("utf-8", "replace")
    return unicodedata.normalize("NFKC", escape)


def _decode_base64(text: str) -> Iterator[Decoded]:
    def locate(
        offset: int, locate_in_run: Callable, shift: int, start: int, end: int
    ) -> Span:
        start, end = locate_in_run(shift + start * 4 // 3, shift + (end * 4 + 2) // 3)
        return offset + start, offset + end

    for offset, run in _base64_runs(text):
        _, encoded, locate_in_run = _substitute_with_offsets(
            "", run, _LINE_BREAK, lambda _: ""
        )
        # Try all four alignments, as the run may have an unencoded prefix such as a URL path.
        for shift in range(4):
            aligned = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]
            data = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")
            yield Decoded("base64", data, partial(locate, offset, locate_in_run, shift))


def _base64_runs(text: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of each base64 run, unless all of its lines are plain words."""
    for match in _BASE64.finditer(text):
        words_end = _PLAIN_WORDS.match(match[0]).end()
        if words_end == len(match[0]):
            continue
        # Leading words are probably prose but could be base64, so yield both candidates.
        if words_end:
            yield match.start() + words_end, match[0][words_end:]
        yield match.start(), match[0]


def _decode_hex(text: str) -> Iterator[Decoded]:
    def locate(offset: int, start: int, end: int) -> Span:
        return offset + 2 * start, offset + 2 * end

    for match in _HEX.finditer(text):
        data = bytes.fromhex(match[0][: len(match[0]) // 2 * 2]).decode("latin-1")
        yield Decoded("hex", data, partial(locate, match.start()))


def _is_text_or_compressed(decoded: Decoded) -> bool:
    """Return whether the decoded bytes look like text or a compressed stream."""
    if _PRINTABLE.search(decoded.text) or _COMPRESSION_MAGIC.search(decoded.text):
        return True
    as_utf8 = decoded.text.encode("latin-1").decode("utf-8", "replace")
    return "\N{REPLACEMENT CHARACTER}" not in as_utf8


def _decompress_streams(text: str, max_chars: int) -> Iterator[Decoded]:
    def locate(stream_span: Span, start: int, end: int) -> Span:
        return stream_span

    magic_matches = list(_COMPRESSION_MAGIC.finditer(text))
    data = memoryview(text.encode("latin-1", "replace") if magic_matches else b"")
    for match in magic_matches:
        try:
            decompressed = _DECOMPRESSORS[match.lastgroup](
                data[match.start() :], max_chars
            )
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            continue
        locate_stream = partial(locate, (match.start(), len(text)))
        yield Decoded(match.lastgroup, decompressed.decode("latin-1"), locate_stream)
