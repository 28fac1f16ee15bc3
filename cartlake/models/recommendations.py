"""Top-N recommendations of products that a buyer has not yet purchased.

Buyers tend to return to categories they have purchased from. A product's score is its next-purchase
probability under a mixture of two models: popularity within the buyer's categories, weighted by category
affinity, and global popularity.

The ranking within each category, like the global ranking, is therefore the same for every buyer. Each
ranking is identified by the ``shelf`` column and paginated. Candidates come from the first page of each of
a buyer's rankings, and from a later page only if they have purchased most of the previous one. This gives
the exact top scores without cross joining buyers with the catalogue or collecting a buyer's full history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from cartlake.functions.numbers import or_zero
from cartlake.functions.times import utc_date, integer_divide
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts, join_skewed
from cartlake.operators.sequences import Sequences, position
from cartlake.plans.views import (
    PURCHASED_AT,
    TRAINING_CUTOFF_DATE,
    buyer_orders,
    category,
    with_product,
)
from cartlake.sources.lake import Lake
from cartlake.sources.storage import materialize

CATEGORY_LOYALTY = 0.5

BUYER_KEY = "customer_unique_id"

# Spark sizes tasks by shuffle bytes, and candidates compress so well that one task would otherwise get many millions.
CANDIDATES_PER_TASK = 1 << 18

_ALL_CATEGORIES = "everything"


def _purchases_by_category(lake: Lake, cutoff_date: date) -> DataFrame:
    """Return each distinct buyer-product pair twice: for its category ranking and the global one (``shelf``)."""
    orders = buyer_orders(lake).filter(utc_date(PURCHASED_AT) < cutoff_date)
    items = lake.order_items.filter(col("product_id") != "")
    buyer_products = join_skewed(items, orders, "order_id").select(
        BUYER_KEY, "product_id"
    )
    purchases = materialize(
        with_product(buyer_products.distinct(), lake).select(
            BUYER_KEY, "product_id", category()
        ),
        "purchases",
    )
    ranking_keys = array(lit(_ALL_CATEGORIES), concat(lit("category "), "category"))
    return purchases.select(
        BUYER_KEY, "product_id", explode(ranking_keys).alias("shelf")
    )


def _rank_products(purchases: DataFrame, page_size: int) -> DataFrame:
    """Rank products per ``shelf`` by descending buyer count, adding their ``page`` and ``share`` of purchases."""
    counts = deduplicate_with_counts(purchases.drop(BUYER_KEY), "buyers").withColumn(
        "descending", -col("buyers")
    )
    rankings = Sequences.of(counts, ["shelf"], ["descending", "product_id"])
    totals = rankings.rows.groupBy("shelf").agg(F.sum("buyers").alias("total"))
    return join_skewed(rankings.scan(place=position()).rows, totals, "shelf").select(
        "shelf",
        "product_id",
        "place",
        integer_divide(col("place") - 1, page_size).alias("page"),
        (col("buyers") / col("total")).alias("share"),
    )


def _build_candidate_pages(rankings: DataFrame) -> DataFrame:
    """Collect each page's products into ``offers`` in rank order, with their category and overall purchase shares."""
    is_overall = col("shelf") == _ALL_CATEGORIES
    overall_shares = rankings.filter(is_overall).select(
        "product_id", col("share").alias("overall_share")
    )
    category_share = when(is_overall, 0.0).otherwise(col("share")).alias("share")
    candidates = sort_array(
        collect_list(struct("place", "product_id", category_share, "overall_share"))
    )
    return (
        rankings.join(overall_shares, "product_id")
        .groupBy("shelf", "page")
        .agg(candidates.alias("offers"))
    )


def _select_buyer_pages(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Select each buyer's candidate pages, with purchased products (``owned``) and category affinity (``interest``)."""
    purchased = join_skewed(purchases, rankings, ["product_id", "shelf"]).groupBy(
        BUYER_KEY, "shelf", "page"
    )
    purchased = materialize(
        purchased.agg(collect_list("product_id").alias("owned")), "owned"
    )
    purchase_counts = purchased.groupBy(BUYER_KEY, "shelf").agg(
        F.sum(size("owned")).alias("bought")
    )
    buyer_totals = purchase_counts.filter(col("shelf") == _ALL_CATEGORIES).select(
        BUYER_KEY, col("bought").alias("overall")
    )
    affinity = (col("bought") / col("overall")).alias("interest")
    affinities = join_skewed(purchase_counts, buyer_totals, BUYER_KEY).select(
        BUYER_KEY, "shelf", affinity
    )
    # A page holds 2 * count products, so the next page is needed only if more than half are already purchased.
    next_pages = purchased.filter(size("owned") > count).select(
        BUYER_KEY, "shelf", (col("page") + 1).alias("page")
    )
    pages = affinities.withColumn("page", lit(0)).unionByName(
        join_skewed(next_pages, affinities, [BUYER_KEY, "shelf"])
    )
    return pages.join(purchased, [BUYER_KEY, "shelf", "page"], "left")


def recommendations(
    lake: Lake,
    cutoff_date: date = TRAINING_CUTOFF_DATE,
    count: int = 10,
    loyalty: float = CATEGORY_LOYALTY,
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products, based on orders placed before ``cutoff_date``."""
    purchases = _purchases_by_category(lake, cutoff_date)
    rankings = materialize(_rank_products(purchases, 2 * count), "places")
    pages = _build_candidate_pages(rankings)
    buyer_pages = materialize(
        _select_buyer_pages(purchases, rankings, count), "open-pages"
    )

    score = loyalty * col("interest") * col("share") + (1 - loyalty) * col(
        "overall_share"
    )
    # A page's top unpurchased products are always within its first (count + number purchased) entries.
    top_candidates = F.slice("offers", 1, count + or_zero(array_size("owned")))

    def score_candidates(
        selected_pages: DataFrame, candidate_pages: DataFrame
    ) -> DataFrame:
        return (
            join_skewed(selected_pages, candidate_pages, ["shelf", "page"])
            .select(BUYER_KEY, "interest", "owned", inline(top_candidates))
            .filter(col("owned").isNull() | ~array_contains("owned", col("product_id")))
            .select(BUYER_KEY, "product_id", score.alias("score"))
        )

    def select_top_n(df: DataFrame, limit: int) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(BUYER_KEY).orderBy(desc("score"), "product_id")
        )
        return df.withColumn("recommendation_rank", rank).filter(
            col("recommendation_rank") <= limit
        )

    # All buyers share the same few first pages. Materialize them separately so that Spark can broadcast them.
    is_first_page = col("page") == 0
    first_page_candidates = score_candidates(
        buyer_pages.filter(is_first_page),
        materialize(pages.filter(is_first_page), "first-pages"),
    )
    # A product can appear in both its category ranking and the global one, so keep 2 * count until deduplication.
    later_page_candidates = select_top_n(
        score_candidates(buyer_pages.filter(~is_first_page), pages), 2 * count
    ).drop("recommendation_rank")
    num_partitions = max(
        buyer_pages.count() * count // CANDIDATES_PER_TASK + 1,
        buyer_pages.sparkSession.sparkContext.defaultParallelism,
    )
    candidates = first_page_candidates.unionByName(later_page_candidates).repartition(
        num_partitions, BUYER_KEY
    )
    deduplicated = candidates.groupBy(BUYER_KEY, "product_id").agg(
        F.max("score").alias("score")
    )
    return select_top_n(deduplicated, count).select(
        BUYER_KEY, "recommendation_rank", "product_id", "score"
    )


@job
def buyer_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each buyer from their purchase history."""
    return recommendations(Lake.open(spark, data_dir))
