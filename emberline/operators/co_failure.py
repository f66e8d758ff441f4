"""Find services in an application that fail in the same hours, suggesting a shared root cause.

This is an exact set-similarity join followed by connected components. The join uses the prefix,
length and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), and the bitmap filter of Sandes et al., "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2020). None of them produces false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from emberline.functions.measures import zero_if_null
from emberline.functions.times import has_timestamp
from emberline.operators.components import connected_components, spanning_forest
from emberline.operators.grouping import (
    SERIES_COLUMNS,
    SERVICE_COLUMN,
    build_hour_masks,
)
from emberline.operators.skew import choose_join_strategy, join_summary
from emberline.sources.scratch import checkpoint_rows

# Maximum number of patterns per join key on each side of the join.
TILE_SIZE = 1_000

_PATTERN_COLUMNS = ("application_id", "stretches", "masks", "size")
_BUCKET_KEY = ("application_id", "hour")
_BITMAP_WORDS = 8


@dataclass(frozen=True)
class _LinkRule:
    """Thresholds for linking two sets of breached hours, using integer math to avoid rounding."""

    min_shared: int
    share: Fraction

    def accepts(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets of these sizes are linked, given `overlap` hours in common."""
        numerator, denominator = self.share.as_integer_ratio()
        # overlap / (size_a + size_b - overlap) >= numerator / denominator, solved for overlap.
        scaled_min_overlap = greatest(
            (size_a + size_b) * numerator,
            lit(self.min_shared * (numerator + denominator)),
        )
        return overlap * (numerator + denominator) >= scaled_min_overlap


def co_failing_groups(
    metrics: DataFrame,
    min_shared_hours: int = 3,
    min_share: float = 0.25,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per linked series, labelled with its group (connected component).

    Two series in the same application are linked if both breached their error budget in at least
    `min_shared_hours` common hours, and the Jaccard similarity of their breached hours is at least
    `min_share`. Rows without an application or timestamp are ignored.

    Series with identical breached hours are first deduplicated into one pattern, so an outage that
    affects thousands of services identically generates no pairs.
    """
    if min_shared_hours < 1 or not 0 < min_share <= 1:
        raise ValueError("min_shared_hours must be at least 1 and min_share in (0, 1]")
    rule = _LinkRule(min_shared_hours, Fraction(min_share).limit_denominator(10_000))

    series_df = checkpoint_rows(
        _build_breach_masks(metrics).where(col("size") >= min_shared_hours)
    )
    patterns_df = checkpoint_rows(
        series_df.groupBy(*_PATTERN_COLUMNS)
        .agg(count("*").alias("members"), F.min(SERVICE_COLUMN).alias("first_name"))
        .withColumn("pattern", monotonically_increasing_id())
    )
    # Reduce edges in the tasks that produce them, so the full set is never materialized or shuffled.
    forest_df = checkpoint_rows(
        spanning_forest(_find_linked_pairs(patterns_df, rule, tile_size))
    )
    neighbour_counts_df = (
        forest_df.groupBy("a").agg(F.sum("weight")).toDF("pattern", "neighbours")
    )
    components_df = connected_components(forest_df).withColumnRenamed("node", "pattern")
    linked_df = checkpoint_rows(
        patterns_df.join(
            components_df.join(neighbour_counts_df, "pattern"), "pattern", "left"
        )
        .withColumn("component", coalesce("component", "pattern"))
        .withColumn("direct_links", col("members") - 1 + zero_if_null("neighbours"))
        .where("direct_links > 0")
    )
    groups_df = linked_df.groupBy("component").agg(
        F.min("first_name").alias("group_name"), F.sum("members").alias("group_size")
    )
    output_columns = ("group_name", "group_size", "direct_links")
    pattern_groups_df = choose_join_strategy(linked_df)(
        linked_df, groups_df, ["component"]
    ).select(*_PATTERN_COLUMNS, *output_columns)
    return join_summary(series_df, pattern_groups_df, _PATTERN_COLUMNS).select(
        *SERIES_COLUMNS, *output_columns
    )


def _build_breach_masks(metrics: DataFrame) -> DataFrame:
    """Count each series' breached hours and encode them as bitmasks, at most 139 per year."""
    breached_df = metrics.where("eb_breached AND application_id != 0").where(
        has_timestamp()
    )
    sorted_masks = sort_array(collect_list(struct("stretch", "mask")))
    return (
        build_hour_masks(breached_df)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            sorted_masks["stretch"].alias("stretches"),
            sorted_masks["mask"].alias("masks"),
            F.sum(bit_count("mask")).alias("size"),
        )
    )


def _find_linked_pairs(
    patterns_df: DataFrame, rule: _LinkRule, tile_size: int
) -> DataFrame:
    """Return each linked pair of patterns once, with `a` having at least as many hours as `b`.

    A linked pair must match on its rarest common hour, and both patterns must have enough hours
    remaining (`left`) from that position. A pattern's most frequent hours, when nearly everything
    fails, therefore never enter the join. Skewed hours are salted into a grid of tiles, each with
    its own join key.
    """
    tokens_df = _rank_hours_by_frequency(patterns_df)
    size, remaining = col("size"), col("left")
    num_tiles = ceil(col("frequency") / tile_size)
    hashed_tile = pmod(xxhash64("pattern"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    larger_df = tokens_df.where(rule.accepts(remaining, size, remaining)).select(
        "*", hashed_tile.alias("tile_a"), all_tiles.alias("tile_b")
    )
    smaller_df = tokens_df.where(rule.accepts(remaining, size, size)).select(
        "*", all_tiles.alias("tile_a"), hashed_tile.alias("tile_b")
    )

    # Each bit that differs between the bitmaps implies an hour present in only one pattern.
    hamming_distance_sql = " + ".join(
        f"bit_count(a.word_{n} ^ b.word_{n})" for n in range(_BITMAP_WORDS)
    )
    max_overlap = expr(
        f"least(a.left, b.left, (a.size + b.size - ({hamming_distance_sql})) div 2)"
    )
    intersection_sql = "a.masks[stretch] & coalesce(b.masks[stretch], 0)"
    has_earlier_match_sql = f"""exists(map_keys(a.masks), stretch -> stretch <= a.rank >> 6 AND
        ({intersection_sql} & if(stretch < a.rank >> 6, -1L, ~shiftleft(-1L, int(a.rank & 63)))) != 0)"""
    overlap = expr(
        f"aggregate(map_keys(a.masks), 0L, (n, stretch) -> n + bit_count({intersection_sql}))"
    )
    return (
        larger_df.alias("a")
        .join(smaller_df.alias("b").hint("merge"), [*_BUCKET_KEY, "tile_a", "tile_b"])
        .where("a.size > b.size OR (a.size = b.size AND a.pattern > b.pattern)")
        .where(rule.accepts(max_overlap, col("a.size"), col("b.size")))
        .where(
            ~expr(has_earlier_match_sql)
            & rule.accepts(overlap, col("a.size"), col("b.size"))
        )
        .select("application_id", "a.pattern", "b.pattern", "a.members", "b.members")
        .toDF("scope", "a", "b", "weight_a", "weight_b")
    )


def _rank_hours_by_frequency(patterns_df: DataFrame) -> DataFrame:
    """Return one row per pattern and hour, with the hours remaining (`left`) in rarest-first order.

    Hours are ranked by log2 frequency bucket, then by time. Each row includes all of its pattern's
    ranks as `masks`, so candidate pairs can be verified without another join.
    """
    bitmap_exprs = (
        f"aggregate(filter(masks, (_, i) -> pmod(stretches[i], {_BITMAP_WORDS}) = {n}), 0L, "
        f"(bits, mask) -> bits | mask) AS word_{n}"
        for n in range(_BITMAP_WORDS)
    )
    hours_sql = """flatten(zip_with(stretches, masks, (stretch, mask) ->
        transform(filter(sequence(0, 63), n -> getbit(mask, n) = 1), n -> 64 * stretch + n)))"""
    pattern_columns = ["application_id", "pattern", "size", "members"]
    tokens_df = (
        patterns_df.selectExpr(*pattern_columns, f"{hours_sql} AS hours", *bitmap_exprs)
        .withColumn("hour", explode("hours"))
        .drop("hours")
    )
    frequencies_df = tokens_df.groupBy(*_BUCKET_KEY).agg(count("*").alias("frequency"))
    pattern_columns += [f"word_{n}" for n in range(_BITMAP_WORDS)]
    return (
        join_summary(tokens_df, frequencies_df, _BUCKET_KEY)
        .where("frequency > 1")
        .withColumn("rank", expr("shiftleft(ceil(log2(frequency)), 32) + hour"))
        .repartition("pattern")
        .groupBy(*pattern_columns, expr("rank >> 6").alias("stretch"))
        .agg(
            expr("bit_or(shiftleft(1L, int(rank & 63)))").alias("mask"),
            collect_list(struct("rank", "hour", "frequency")).alias("hours"),
        )
        .groupBy(*pattern_columns)
        .agg(
            map_from_entries(sort_array(collect_list(struct("stretch", "mask")))),
            sort_array(flatten(collect_list("hours")), asc=False),
        )
        .toDF(*pattern_columns, "masks", "commonest_first")
        .select(*pattern_columns, "masks", posexplode("commonest_first"))
        .selectExpr(*pattern_columns, "masks", "col.*", "pos + 1 AS left")
    )
