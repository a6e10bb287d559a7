"""Exact item co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so all pairs are generated only for small baskets. For large baskets,
neighbour counts use bitmap unions, and frequent itemsets use a prefix filter followed by a self-join in blocks of
bounded size. Both approaches work for any number of large baskets.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    ceil,
    col,
    conv,
    count_if,
    desc,
    element_at,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from marketlake.operators.joins import lookup
from marketlake.operators.ranking import top_per_group, with_running_totals
from marketlake.workspace import materialize

# Block size for the self-join. Baskets with more items than this are treated as large.
BLOCK_ITEMS = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized basket data: distinct ``(basket, item)`` rows in ``lines`` and basket sizes in ``sizes``."""

    lines: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, basket: str, item: str) -> "Baskets":
        lines = materialize(
            df.select(col(basket).alias("basket"), col(item).alias("item")).distinct(),
            "lines",
        )
        return cls(
            lines,
            materialize(
                lines.groupBy("basket").agg(F.count("*").alias("basket_size")), "sizes"
            ),
        )

    def count(self) -> int:
        return self.sizes.count()

    def shared_lines(self) -> DataFrame:
        """Return the lines of multi-item baskets, with their ``basket_size``."""
        return lookup(self.lines, self.sizes.filter(col("basket_size") > 1), "basket")

    def item_counts(self) -> DataFrame:
        """Return the number of ``baskets`` containing each ``item``."""
        return self.lines.groupBy("item").agg(F.count("*").alias("baskets"))

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

        Each row has the sorted ``members`` and their support count in ``baskets``. A prefix filter (Chaudhuri et al.,
        2006) excludes each item from the ``min_support - 1`` largest of its large baskets. The members of a frequent
        itemset share more baskets than that, so they still co-occur in the smallest one. Only frequent items are
        paired, and only frequent itemsets are extended, using frequent pairs from the same basket.
        """
        is_frequent = col("baskets") >= min_support
        is_large = col("basket_size") > BLOCK_ITEMS
        lines = lookup(
            self.shared_lines(),
            self.item_counts().filter(is_frequent),
            "item",
            skew_of=self.lines,
        )
        lines = materialize(lines.withColumn("large", is_large), "lines")
        large = materialize(
            lines.filter("large").select("item", "basket", "basket_size"), "large"
        )
        excluded_lines = top_per_group(
            large, ["item"], [desc("basket_size"), "basket"], min_support - 1, "turn"
        )
        prefix_lines = lines.filter("large").join(
            excluded_lines, ["basket", "item"], "left_anti"
        )
        occurrences = _pairs(lines.filter("NOT large").unionByName(prefix_lines))

        def find_frequent(candidates: DataFrame, size: int) -> DataFrame:
            counts = candidates.groupBy("members").agg(
                count_if(~col("large")).alias("baskets")
            )
            return (
                counts
                if large.isEmpty()
                else _add_large_basket_counts(counts, size, large)
            ).filter(is_frequent)

        levels, frequent_pairs = [], None
        for size in range(2, max_size):
            levels.append(materialize(find_frequent(occurrences, size), "sets"))
            pruned = materialize(
                lookup(
                    occurrences, levels[-1].select("members"), "members", "left_semi"
                ),
                "occurrences",
            )
            frequent_pairs = pruned if frequent_pairs is None else frequent_pairs
            occurrences = _extend_itemsets(pruned, frequent_pairs)
        itemsets = reduce(DataFrame.union, levels, find_frequent(occurrences, max_size))
        return itemsets.select(sort_array("members").alias("members"), "baskets")

    def neighbour_counts(self) -> DataFrame:
        """Return each ``item`` with ``neighbours``, the number of distinct other items it shares a basket with."""
        lines = self.shared_lines()
        is_large = col("basket_size") > BLOCK_ITEMS
        pairs = _pairs(
            lines.filter(~is_large).withColumns(
                {"baskets": lit(0), "large": lit(False)}
            )
        )
        pairs = pairs.select("members").distinct()
        counts = []
        if not self.sizes.filter(is_large).isEmpty():
            items, bitmaps = _group_by_large_baskets(
                materialize(lines.filter(is_large).select("item", "basket"), "large")
            )
            group_counts = bitmaps.groupBy("circle").agg(
                (F.sum(bitmap_count("bitmap")) - 1).alias("neighbours")
            )
            counts.append(
                lookup(items, group_counts, "circle").select("item", "neighbours")
            )
            pairs = _exclude_large_basket_pairs(
                materialize(pairs, "pairs"), items, bitmaps
            )
        pair_counts = pairs.select(
            explode("members").alias("item"), lit(1).cast("bigint").alias("neighbours")
        )
        return (
            reduce(DataFrame.union, counts, pair_counts)
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )


def _pairs(lines: DataFrame) -> DataFrame:
    """Generate the item pairs in each ``basket`` with a blocked self-join. ``members`` lists the rarer item first."""
    num_blocks = ceil(col("basket_size") / BLOCK_ITEMS).cast("int")
    item_block = pmod(F.hash("item"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    member = struct("baskets", "item")
    left = lines.select(
        "basket",
        item_block.alias("row"),
        all_blocks.alias("column"),
        member.alias("rarer"),
        "large",
    )
    right = lines.select(
        "basket",
        all_blocks.alias("row"),
        item_block.alias("column"),
        member.alias("commoner"),
    )
    return (
        left.join(right, ["basket", "row", "column"])
        .filter(col("rarer") < col("commoner"))
        .select(
            "basket", "large", array("rarer.item", "commoner.item").alias("members")
        )
    )


def _extend_itemsets(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend itemsets with pairs starting at their last member. The most frequent items start the fewest pairs."""
    members = col("members")
    extensions = pairs.select(
        "basket", members[0].alias("last"), members[1].alias("next")
    )
    joined = lookup(
        itemsets.withColumn("last", element_at(members, -1)),
        extensions,
        ["basket", "last"],
    )
    return joined.select(
        "basket", "large", array_append(members, col("next")).alias("members")
    )


def _add_large_basket_counts(
    counts: DataFrame, size: int, large: DataFrame
) -> DataFrame:
    """Add large-basket support to each itemset's count, checking only the baskets of its first (rarest) member."""
    counts = materialize(counts, "candidates")
    large = large.select("item", "basket")
    members = col("members")
    matches = lookup(counts.select(members, members[0].alias("item")), large, "item")
    for position in range(1, size):
        matches = lookup(
            matches.withColumn("item", members[position]),
            large,
            ["item", "basket"],
            "left_semi",
        )
    return (
        counts.union(matches.select(members, lit(1)))
        .groupBy(members)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _group_by_large_baskets(large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group items by their set of large baskets, and union those baskets into each group's neighbour bitmaps.

    Returns each item's group key (``circle``) and bitmap position (``page``, ``bit``), and each group's ``bitmap``
    per page.
    """
    fingerprint = struct(
        *(
            bit_xor(xxhash64("basket", lit(half))).alias(half)
            for half in ("high", "low")
        )
    )
    fingerprinted = large.groupBy("item").agg(
        fingerprint.alias("circle"), F.min("basket").alias("first_basket")
    )
    numbered = with_running_totals(
        fingerprinted, ["first_basket", "item"], {"number": lit(1)}
    )
    position_columns = bitmap_bucket_number("number").alias(
        "page"
    ), bitmap_bit_position("number").alias("bit")
    items = materialize(numbered.select("item", "circle", *position_columns), "items")

    indexed = materialize(lookup(large, items, "item"), "placed")
    basket_bitmaps = indexed.groupBy("basket", "page").agg(
        bitmap_construct_agg("bit").alias("bitmap")
    )
    joined = lookup(
        indexed.select("circle", "basket").distinct(),
        basket_bitmaps,
        "basket",
        skew_of=indexed,
    )
    group_bitmaps = joined.groupBy("circle", "page").agg(
        bitmap_or_agg("bitmap").alias("bitmap")
    )
    return items, materialize(group_bitmaps, "circles")


def _exclude_large_basket_pairs(
    pairs: DataFrame, items: DataFrame, group_bitmaps: DataFrame
) -> DataFrame:
    """Return the pairs whose items do not co-occur in any large basket."""
    members, bit = col("members"), col("bit")
    pair_items = pairs.select(
        members, members[0].alias("item"), members[1].alias("other")
    )
    with_group = lookup(pair_items, items.select("item", "circle"), "item", "left")
    bit_positions = items.select(col("item").alias("other"), "page", "bit")
    indexed = materialize(
        lookup(with_group, bit_positions, "other", "left", skew_of=pair_items), "pairs"
    )
    byte = conv(F.hex(substring("bitmap", (bit / 8).cast("int") + 1, 1)), 16, 10).cast(
        "int"
    )
    is_bit_set = getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    return (
        lookup(indexed, group_bitmaps, ["circle", "page"], "left")
        .filter(~is_bit_set)
        .select(members)
    )
