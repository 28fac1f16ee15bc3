"""Exact co-occurrence counts for basket members, even when basket sizes are heavily skewed.

Enumerating pairs is quadratic in basket size, so both counts avoid it for large baskets. The remaining
enumeration is split into tiles of bounded size, which tasks process independently.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.reshape import union_by_name
from cartlake.sources.storage import materialize

TILE_SIZE = 256


def _with_basket_sizes(memberships: DataFrame) -> DataFrame:
    return join_skewed(
        memberships,
        deduplicate_with_counts(memberships.select("basket"), "size"),
        "basket",
    )


def _split_into_tiles(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each basket's members into ``tiles`` sorted arrays of up to roughly ``tile_size`` elements."""
    num_tiles = ceil(col("size") / tile_size)
    bucketed = memberships.select(
        "basket",
        "member",
        num_tiles.alias("tiles"),
        pmod(xxhash64("member"), num_tiles).alias("tile"),
    )
    return bucketed.groupBy("basket", "tiles", "tile").agg(
        sort_array(collect_list("member")).alias("members")
    )


def _cross_tile_pairs(left_tiles: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join ``left_tiles`` to ``tiles`` on ``basket`` and ``tile``, and return the cross product of their members."""
    right_tiles = tiles.select("basket", "tile", col("members").alias("hosts"))
    joined = left_tiles.repartition("basket", "tile").join(
        right_tiles, ["basket", "tile"]
    )
    pairs = joined.withColumn("one", explode("members")).withColumn(
        "other", explode("hosts")
    )
    return pairs.select(
        least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )


def _within_basket_pairs(tiles: DataFrame) -> DataFrame:
    """Return member pairs ``a`` < ``b``, once for each basket that contains both."""
    later_members = F.slice("members", col("at") + 2, size("members"))
    exploded = tiles.select("members", posexplode("members").alias("at", "a"))
    same_tile_pairs = exploded.select("a", explode(later_members).alias("b"))
    replicated_tiles = tiles.filter(col("tile") > 0).withColumn(
        "tile", explode(sequence(lit(0), col("tile") - 1))
    )
    return same_tile_pairs.unionByName(_cross_tile_pairs(replicated_tiles, tiles))


class Baskets:
    """Co-occurrence queries over distinct ``basket`` and ``member`` rows, with string or integer ids.

    ``rows`` adds the basket ``size`` and excludes single-member baskets.
    """

    def __init__(self, memberships: DataFrame, tile_size: int = TILE_SIZE):
        self.tile_size = tile_size
        self.rows = materialize(
            _with_basket_sizes(memberships).filter(col("size") > 1), "baskets"
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return member pairs ``a`` < ``b`` that share at least ``min_support`` baskets, with the count as ``support``.

        Uses prefix filtering: each member is pruned from its ``min_support - 1`` largest baskets. A frequent pair is
        still generated from its smallest shared basket, and the pruned baskets are then checked to complete its count.
        """
        size_rank = row_number().over(
            Window.partitionBy("member").orderBy(desc("size"), "basket")
        )
        pruned = self.rows.select("member", "basket", size_rank.alias("place")).filter(
            col("place") < min_support
        )
        pruned = materialize(pruned.drop("place"), "largest-baskets")
        candidates = self._pairs_in(
            self.rows.drop("size").join(pruned, ["member", "basket"], "left_anti")
        )
        candidates = materialize(
            deduplicate_with_counts(candidates, "support"), "pairs"
        )

        def join_pruned_baskets(join_key: str, partner_col: str) -> DataFrame:
            return join_skewed(
                candidates, pruned.toDF(join_key, "basket"), join_key
            ).withColumn("member", col(partner_col))

        pruned_matches = (
            join_pruned_baskets("a", "b")
            .union(join_pruned_baskets("b", "a"))
            .join(self.rows, ["member", "basket"], "left_semi")
        )
        counts = candidates.union(
            pruned_matches.select("a", "b", "basket")
            .distinct()
            .select("a", "b", lit(1))
        )
        return (
            counts.groupBy("a", "b")
            .agg(F.sum("support").alias("support"))
            .filter(col("support") >= min_support)
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` that share a basket with each ``member``.

        Members of the same set of large baskets form an equivalence class (``kind``) and have the same neighbours
        in those baskets. For large baskets, only class pairs are enumerated. Member pairs from the other baskets
        are counted unless their classes already co-occur.
        """
        is_large = col("size") > self.tile_size
        pairs = _within_basket_pairs(
            _split_into_tiles(self.rows.filter(~is_large), self.tile_size)
        ).distinct()
        large_baskets = self.rows.filter(is_large)
        counts = []
        if not large_baskets.isEmpty():
            digest = concat_ws(
                ":", *(bit_xor(xxhash64(lit(salt), "basket")) for salt in range(2))
            )
            member_classes = materialize(
                large_baskets.groupBy("member").agg(digest.alias("kind")), "kinds"
            )
            class_sizes = deduplicate_with_counts(
                member_classes.select("kind"), "neighbours"
            )
            basket_classes = (
                join_skewed(large_baskets, member_classes, "member")
                .select("basket", col("kind").alias("member"))
                .distinct()
            )
            class_pairs = materialize(
                self._pairs_in(basket_classes).distinct(), "kind-pairs"
            )
            class_adjacency = (
                class_pairs.union(class_pairs.select("b", "a"))
                .union(class_sizes.select("kind", "kind"))
                .toDF("kind_a", "kind_b")
            )

            neighbours_by_class = join_skewed(
                class_adjacency, class_sizes.toDF("kind_b", "neighbours"), "kind_b"
            ).groupBy("kind_a")
            counts_by_class = neighbours_by_class.agg(F.sum("neighbours") - 1).toDF(
                "kind", "neighbours"
            )
            counts.append(
                join_skewed(member_classes, counts_by_class, "kind").drop("kind")
            )
            for side in ("a", "b"):
                pairs = join_skewed(
                    pairs, member_classes.toDF(side, f"kind_{side}"), side, "left"
                )
            pairs = join_skewed(
                pairs, class_adjacency, ["kind_a", "kind_b"], "left_anti"
            )
        counts.append(
            pairs.select(
                explode(array("a", "b")).alias("member"), lit(1).alias("neighbours")
            )
        )
        return (
            union_by_name(counts)
            .groupBy("member")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    def _pairs_in(self, memberships: DataFrame) -> DataFrame:
        return _within_basket_pairs(
            _split_into_tiles(_with_basket_sizes(memberships), self.tile_size)
        )
