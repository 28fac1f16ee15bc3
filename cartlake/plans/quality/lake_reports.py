"""Reports on duplicate, missing and inconsistent data in the lake, and its impact on the KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    when,
)

from cartlake.entities import (
    CUSTOMERS,
    DELIVERED,
    DOUBLE,
    ENTITIES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TEXT,
    Entity,
)
from cartlake.functions.numbers import Money, finite_or_null, or_zero
from cartlake.functions.sketches import distinct_estimate, distinct_sketch
from cartlake.jobs import job
from cartlake.operators.joins import deduplicate_with_counts
from cartlake.operators.reshape import union_by_name
from cartlake.plans.gold.revenue import GROUP, weighted_items
from cartlake.plans.views import (
    APPROVED_AT,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    any_canceled,
    merge_by_id,
)
from cartlake.sources.lake import Lake

# Maps each foreign key relation to its (child, parent) tables.
FOREIGN_KEYS = {
    "item_order": (ORDER_ITEMS, ORDERS),
    "item_product": (ORDER_ITEMS, PRODUCTS),
    "item_seller": (ORDER_ITEMS, SELLERS),
    "payment_order": (ORDER_PAYMENTS, ORDERS),
    "order_customer": (ORDERS, CUSTOMERS),
}


def _table_name(entity: Entity) -> Column:
    return lit(f"lake_{entity.name}").alias("table_name")


def count_duplicates(lake: Lake) -> DataFrame:
    """Count each table's rows, distinct rows, distinct natural keys, and keys with conflicting rows."""

    def build_report(entity: Entity) -> DataFrame:
        versions = deduplicate_with_counts(lake.table(entity), "copies")
        key_stats = versions.groupBy(*entity.natural_key).agg(
            F.sum("copies").alias("rows"), count("*").alias("versions")
        )
        return key_stats.agg(
            _table_name(entity),
            or_zero(F.sum("rows")).alias("row_count"),
            or_zero(F.sum("versions")).alias("distinct_rows"),
            count("*").alias("distinct_keys"),
            count_if(col("versions") > 1).alias("conflicting_keys"),
            or_zero(F.max("rows")).alias("max_rows_per_key"),
        )

    return union_by_name(map(build_report, ENTITIES))


def find_orphan_keys(lake: Lake) -> DataFrame:
    """Find foreign keys with no matching parent row. Both sides are deduplicated by id before the join."""

    def find_orphans(relation: str, child: Entity, parent: Entity) -> DataFrame:
        key = col(parent.id_column).alias("missing_id")
        child_keys = lake.table(child).select(key)
        parent_keys = lake.table(parent).select(key)
        orphans = deduplicate_with_counts(child_keys, "row_count").join(
            parent_keys.distinct(), "missing_id", "left_anti"
        )
        return orphans.select(lit(relation).alias("relation"), "*")

    return union_by_name(
        find_orphans(relation, *tables) for relation, tables in FOREIGN_KEYS.items()
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Count the rows that violate each timeline rule, per order."""
    purchased, approved, shipped, delivered = map(
        col, (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
    )
    has_missing_date = (
        purchased.isNull() | delivered.isNull() | col(PROMISED_AT).isNull()
    )
    rules = {
        "approved_before_purchase": approved < purchased,
        "shipped_before_approved": shipped < approved,
        "delivered_before_shipped": delivered < shipped,
        "delivered_before_purchase": delivered < purchased,
        "delivered_without_dates": (col("order_status") == DELIVERED)
        & has_missing_date,
    }
    violation = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return deduplicate_with_counts(
        orders.select("order_id", violation.alias("violation")).dropna(
            subset="violation"
        ),
        "row_count",
    )


def find_unreconciled_orders(lake: Lake) -> DataFrame:
    """Find orders whose item and payment totals do not match to the cent. Exact duplicates count once."""

    def sum_cents_per_order(
        df: DataFrame, amount: Money, output_column: str
    ) -> DataFrame:
        return (
            df.distinct()
            .groupBy("order_id")
            .agg(amount.sum().cents().alias(output_column))
        )

    price, freight, payment = (
        Money.of(finite_or_null(name)).or_zero()
        for name in ("price", "freight_value", "payment_value")
    )
    item_totals = sum_cents_per_order(lake.order_items, price + freight, "due")
    payment_totals = sum_cents_per_order(lake.order_payments, payment, "paid")
    due, paid = col("due"), col("paid")
    finding = (
        when(due.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(paid > due, "overpaid")
        .otherwise("underpaid")
    )
    return (
        item_totals.join(payment_totals, "order_id", "full")
        .filter(~due.eqNullSafe(paid))
        .select(
            "order_id",
            (due / 100).alias("amount_due"),
            (paid / 100).alias("amount_paid"),
            ((paid - due) / 100).alias("difference"),
            finding.alias("finding"),
        )
    )


def measure_duplicate_inflation(lake: Lake) -> DataFrame:
    """Compare the reported revenue KPI with the same metrics computed over a deduplicated lake."""
    deduplicated = lake.replacing(
        order_items=lake.order_items.distinct(),
        orders=merge_by_id(lake, ORDERS, any_canceled().alias("is_canceled")).filter(
            ~col("is_canceled")
        ),
        customers=merge_by_id(lake, CUSTOMERS),
        products=merge_by_id(lake, PRODUCTS),
    )
    variants = {"reported": lake, "deduplicated": deduplicated}
    gross = (Money.of("price") + Money.of("freight_value")) * col("copies")

    def compute_totals(variant: str) -> DataFrame:
        grouped = weighted_items(variants[variant]).groupBy(
            *GROUP, lit(variant).alias("reading")
        )
        return grouped.agg(
            F.sum("copies").alias("items"), gross.sum().rounded().alias("revenue")
        )

    def pivot_metric(variant: str, metric: str) -> Column:
        return F.max(when(col("reading") == variant, col(metric)))

    totals = union_by_name(map(compute_totals, variants))
    return totals.groupBy(*GROUP).agg(
        *(
            or_zero(pivot_metric(variant, "items")).alias(f"{variant}_items")
            for variant in variants
        ),
        *(
            pivot_metric(variant, "revenue").alias(f"{variant}_revenue")
            for variant in variants
        ),
    )


def profile_columns(lake: Lake) -> DataFrame:
    """Compute exact null, empty-string and non-finite counts and an approximate distinct count for each column."""

    def profile_column(entity: Entity, name: str) -> Column:
        is_empty = f"{name} = ''" if entity.columns[name] == TEXT else "false"
        is_not_finite = (
            f"abs({name}) >= double('inf')"
            if entity.columns[name] == DOUBLE
            else "false"
        )
        counts = expr(f"""struct(
                'lake_{entity.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                count_if({name} IS NULL) AS null_count, count_if({is_empty}) AS empty_count,
                count_if({is_not_finite}) AS non_finite_count
            )""")
        return counts.withField(
            "approx_distinct", distinct_estimate(distinct_sketch(col(name)))
        )

    def build_report(entity: Entity) -> DataFrame:
        profiles = array(*(profile_column(entity, name) for name in entity.columns))
        return lake.table(entity).agg(profiles.alias("rows")).select(inline("rows"))

    return union_by_name(map(build_report, ENTITIES))


@job
def lake_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting keys in the six lake tables."""
    return count_duplicates(Lake.open(spark, data_dir))


@job
def lake_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no parent row in the lake; the KPIs drop or relabel the orphaned rows."""
    return find_orphan_keys(Lake.open(spark, data_dir))


@job
def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with out-of-sequence or missing timestamps, which distort the delivery KPI."""
    return find_timeline_violations(Lake.open(spark, data_dir).orders)


@job
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose payments do not match their item totals."""
    return find_unreconciled_orders(Lake.open(spark, data_dir))


@job
def revenue_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and restated rows inflate the revenue KPI."""
    return measure_duplicate_inflation(Lake.open(spark, data_dir))


@job
def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every lake column: nulls, empty strings, non-finite numbers and approximate distinct values."""
    return profile_columns(Lake.open(spark, data_dir))
