"""Exact co-occurrence counts for item pairs that share at least two baskets, for baskets of any size.

Items that appear in only one basket cannot form such a pair and are pruned first. The pairs of a large basket are then
enumerated in tiles across many tasks. The few largest baskets are not enumerated: each item has a bitmask of its
membership in them, which adds them to the count of any pair found elsewhere. A frequent pair that occurs only in those
baskets lies in the intersection of two of them, where every pair qualifies. The cost of a single huge basket is
therefore linear in its row count.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import map_label
from tallyhouse.operators.lookup import skew_join
from tallyhouse.sources.scratch import materialize

TILE_ITEMS = 256

# Maximum number of baskets tracked in the bitmask. Only baskets larger than one tile qualify.
MAX_GIANTS = 16


def count_frequent_pairs(
    basket_items: DataFrame, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with basket counts for ``both`` and for each (``count_a``, ``count_b``).

    ``basket_items`` must be a materialized table of distinct (``basket``, ``item``) rows without nulls.
    """
    sizes = _find_large_baskets(basket_items, tile_items)
    basket_bits = {
        row.basket: 1 << bit
        for bit, row in enumerate(
            sizes.orderBy(desc("parts"), "basket").take(MAX_GIANTS)
        )
    }
    flagged = basket_items.withColumn("giants", map_label("basket", basket_bits, 0))
    items = flagged.groupBy("item").agg(
        count("*").alias("count"), bit_or("giants").alias("giants")
    )
    items = materialize(items.filter(col("count") > 1))

    regular_baskets = skew_join(
        flagged.filter(col("giants") == 0),
        items,
        "item",
        "left_semi",
        spread_by="basket",
    )
    pairs = _generate_item_pairs(regular_baskets, sizes, basket_items).withColumn(
        "listed", lit(1)
    )
    if len(basket_bits) > 1:
        pair_masks = [
            bit_a | bit_b for bit_a, bit_b in combinations(basket_bits.values(), 2)
        ]
        overlaps = items.withColumn("basket", explode(lit(pair_masks))).filter(
            "giants & basket = basket"
        )
        pairs = pairs.union(
            _generate_item_pairs(
                overlaps, _find_large_baskets(overlaps, tile_items), overlaps
            ).select("*", lit(0))
        )

    pair_counts = origin = materialize(
        pairs.groupBy("item_a", "item_b").agg(F.sum("listed").alias("listed"))
    )
    if not basket_bits:
        pair_counts = pair_counts.filter(col("listed") > 1)
    for side, other_side in ("ab", "ba"):
        item_stats = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pair_counts = skew_join(
            pair_counts,
            item_stats,
            f"item_{side}",
            spread_by=f"item_{other_side}",
            origin=origin,
        )
    support_count = (
        col("listed") + bit_count(col("giants_a").bitwiseAND(col("giants_b")))
    ).alias("both")
    return pair_counts.select(
        "item_a", "item_b", support_count, "count_a", "count_b"
    ).filter(col("both") > 1)


def _find_large_baskets(basket_items: DataFrame, tile_items: int) -> DataFrame:
    sizes = basket_items.groupBy("basket").agg(
        ceil(count("*") / tile_items).alias("parts")
    )
    return materialize(sizes.filter(col("parts") > 1))


def _generate_item_pairs(
    basket_items: DataFrame, sizes: DataFrame, origin: DataFrame
) -> DataFrame:
    """Generate each basket's pairs. Items are hashed into buckets, and a tile pairs a bucket with another or itself."""
    with_sizes = skew_join(
        basket_items, sizes, "basket", "left", spread_by="item", origin=origin
    ).fillna({"parts": 1})
    bucket = pmod(xxhash64("item"), "parts")
    other_bucket = col("other")
    replicated = with_sizes.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    tiles = replicated.groupBy(
        "basket",
        least(bucket, other_bucket).alias("low"),
        greatest(bucket, other_bucket).alias("high"),
    ).agg(
        collect_list(when(bucket <= other_bucket, col("item"))).alias("lows"),
        collect_list(when(bucket >= other_bucket, col("item"))).alias("highs"),
    )
    pairs = (
        tiles.withColumn("a", explode("lows"))
        .withColumn("b", explode("highs"))
        .filter("low < high OR a < b")
    )
    return pairs.select(
        least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b")
    )
