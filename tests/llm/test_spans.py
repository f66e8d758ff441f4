import operator
import random
from itertools import accumulate

from pyspark.sql.functions import col, format_string, greatest

from emberline.llm import spans
from tests.builders import values


def test_prefix_scan_across_chunk_boundaries(spark):
    rng = random.Random(1)
    arrays = [
        rng.choices(range(900), k=size) for size in (0, 1, 127, 128, 129, 256, 700)
    ]
    result_df = spark.createDataFrame(
        [[arr] for arr in arrays], "numbers array<int>"
    ).select(
        spans.prefix_scan(col("numbers"), operator.add).alias("sums"),
        spans.prefix_scan(col("numbers"), greatest).alias("maxima"),
    )
    assert values(result_df, "sums", "maxima") == [
        (list(accumulate(arr, initial=0)), list(accumulate(arr, max, initial=0)))
        for arr in arrays
    ]


def test_replaces_nested_overlapping_and_adjacent_spans(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = [
        ("😀bcdef", [(3, 4), (1, 2)], "😀<1>c<3>ef"),
        ("abcdef", [(1, 2), (1, 5), (2, 3)], "a<1>f"),
        ("abcdef", [(0, 3), (2, 4), (4, 6)], "<0><2><4>"),
        (f"{bom}a{bom}b", [(1, 2)], f"{bom}<1>{bom}b"),
        ("abc", [], "abc"),
        (None, [], None),
    ]
    schema = "text string, spans array<struct<start: int, end: int>>, expected string"
    replaced = spans.replace_spans(
        col("text"), col("spans"), lambda span: format_string("<%d>", span["start"])
    )
    result_df = spark.createDataFrame(cases, schema).select(replaced.alias("text"))
    assert values(result_df, "text") == [case[2] for case in cases]
