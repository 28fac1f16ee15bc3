"""Market basket analysis. A basket is the set of products in an order, regardless of its size or status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
)

from cartlake.jobs import job
from cartlake.operators.codes import collision_free_hash
from cartlake.operators.cooccurrence import Baskets
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.linear import solve_bipartite_system
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize

DAMPING = 0.85
SCORE_TOLERANCE = 0.0008


def _to_basket_members(items: DataFrame) -> DataFrame:
    valid_items = items.filter((col("order_id") != "") & (col("product_id") != ""))
    return valid_items.select(
        col("order_id").alias("basket"), col("product_id").alias("member")
    )


def find_product_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets, and compute their lift."""
    memberships = materialize(_to_basket_members(items).distinct(), "memberships")
    # Prune products in fewer than min_orders baskets, since they cannot be part of a frequent pair.
    frequent_products = deduplicate_with_counts(
        memberships.select("member"), "orders"
    ).filter(col("orders") >= min_orders)
    frequent_products = materialize(frequent_products, "frequent")
    baskets = Baskets(
        join_skewed(memberships, frequent_products, "member", "left_semi")
    )
    pairs = baskets.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = join_skewed(
            pairs,
            frequent_products.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    basket_count = memberships.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("pair_orders")
        * basket_count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.withColumn("lift", lift)


def _with_surrogate_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a numeric surrogate key, which is much cheaper to shuffle on each iteration than the original id."""
    return materialize(
        df.withColumn(key_column, monotonically_increasing_id()), key_column
    )


def compute_copurchase_pagerank(
    items: DataFrame, damping: float = DAMPING, rel_tol: float = SCORE_TOLERANCE
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of baskets its two products share.

    With ``x`` as a product's score divided by its total edge weight, PageRank is the symmetric system
    ``(diag(weight) - damping * edges) x = restart``. Edges are represented by one hub per basket, minus
    each product's self-loops, so the system is solved without enumerating product pairs.

    Each score's relative error is guaranteed to be at most ``rel_tol``: the system's inverse has no
    negative entries and maps ``restart`` to ``x`` and ``(1 - damping) * weight`` to 1, so the
    residual tolerance below bounds the error by ``rel_tol / 2 * (x + min(x))``.
    """
    memberships = _to_basket_members(items)
    product_ids = materialize(memberships.select("member").distinct(), "product-ids")
    basket_hash = collision_free_hash(memberships.select("basket").distinct(), "basket")
    member_hash = collision_free_hash(product_ids, "member")
    baskets = Baskets(
        memberships.select(basket_hash, member_hash).toDF("basket", "member").distinct()
    )
    total_weight = F.sum(col("size") - 1)
    # The restart term is scaled by the number of products here, and the scores are scaled back below.
    products = baskets.rows.groupBy("member").agg(
        total_weight.alias("scale"),
        (total_weight + damping * count("*")).alias("diagonal"),
        lit(1 - damping).alias("target"),
    )
    products = _with_surrogate_key(products, "node")
    hubs = _with_surrogate_key(baskets.rows.select("basket").distinct(), "hub")
    links = join_skewed(
        join_skewed(baskets.rows, products, "member"), hubs, "basket"
    ).select("node", "hub")
    links = materialize(links, "links").withColumn("weight", lit(damping**0.5))

    def compute_residual_tolerance(min_solution: float) -> Column:
        return rel_tol / 2 * (1 - damping) * (1 + min_solution * col("scale"))

    solution = solve_bipartite_system(
        products.drop("member"), links, compute_residual_tolerance
    ).select("node", "solution")
    score = col("solution") * col("scale") / products.agg(count("*")).scalar()
    ranked = products.join(solution, "node").join(baskets.neighbour_counts(), "member")
    with_product_ids = ranked.join(
        product_ids.select(member_hash, "member").toDF("member", "product_id"), "member"
    )
    return with_product_ids.select("product_id", "neighbours", score).toDF(
        "product_id", "neighbour_count", "score"
    )


@job
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with support and lift."""
    return find_product_pairs(Lake.open(spark, data_dir).order_items)


@job
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return compute_copurchase_pagerank(Lake.open(spark, data_dir).order_items)
