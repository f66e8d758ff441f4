"""Column expressions for matching, formatting and replacing text spans.

Offsets are zero-based code point positions, and `end` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from emberline.functions.binding import let

_SCAN_CHUNK_SIZE = 128
_BYTE_ORDER_MARK = bytes.fromhex("0000FEFF")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the `n + 1` running aggregates of `n` non-negative integers, starting with 0.

    Appending to an array copies it, so the values are scanned in small chunks and the chunk totals
    in a second pass. This keeps the cost low even for a text with a million spans.
    """

    def scan(items: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(items, array(lit(0)).cast("array<int>"), accumulate)

    def apply_carry(chunk: Column, carry: Column) -> Column:
        return transform(
            F.slice(chunk, 2, _SCAN_CHUNK_SIZE), lambda result: combine(carry, result)
        )

    def merge_chunks(chunks: Column) -> Column:
        carries = scan(transform(chunks, lambda chunk: element_at(chunk, -1)))
        results = zip_with(chunks, F.slice(carries, 1, size(chunks)), apply_carry)
        return concat(array(lit(0)), flatten(results))

    def scan_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_CHUNK_SIZE))
        return transform(
            starts, lambda start: scan(F.slice(items, start, _SCAN_CHUNK_SIZE))
        )

    return let(let(values, scan_chunks), merge_chunks)


def match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return `(start, end, value)` for the leftmost non-overlapping matches, which must be non-empty.

    Spark does not report match positions, so they are computed as a running sum of match and gap
    lengths. Pass `length_fn` to measure those lengths in units other than code points.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(
            gaps, values, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        ends = F.slice(
            prefix_scan(lengths, lambda acc, length: acc + length), 2, size(values)
        )
        return zip_with(
            values, ends, lambda value, end: _make_span(value, end, length_fn)
        )

    return let(regexp_extract_all(text, pattern, 0), to_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so `slice_code_points` can slice it without scanning."""
    return encode(text, "UTF-32")


def slice_code_points(utf32: Column, start: Column, end: Column) -> Column:
    """Decode the range `[start, end)` of a `code_points` result; empty if `end <= start`."""
    slice_bytes = substring(utf32, start * 4 + 1, greatest(end - start, lit(0)) * 4)
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`, ignoring spans nested in another.

    Text without spans, including null text, is returned unchanged.
    """

    def build_text(edits: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(edit: Column, index: Column) -> Column:
            previous_end = max_ends[index]
            replaced = concat(
                slice_code_points(utf32, previous_end, edit["start"]), edit["text"]
            )
            return when(-edit["minus_end"] > previous_end, replaced)

        suffix = slice_code_points(utf32, element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(edits, build_segment), ""), suffix)

    def apply_edits(edits: Column) -> Column:
        max_ends = prefix_scan(
            transform(edits, lambda edit: -edit["minus_end"]), greatest
        )
        return let(
            max_ends,
            lambda ends: let(
                code_points(text), lambda utf32: build_text(edits, ends, utf32)
            ),
        )

    def to_edit(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            replacement(span).alias("text"),
        )

    edited_text = let(sort_array(transform(spans, to_edit)), apply_edits)
    return when(size(spans) > 0, edited_text).otherwise(text)


def _make_span(
    value: Column, end: Column, length_fn: Callable[[Column], Column]
) -> Column:
    return struct(
        (end - length_fn(value)).alias("start"), end.alias("end"), value.alias("value")
    )
