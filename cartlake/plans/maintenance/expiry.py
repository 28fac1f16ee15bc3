"""PII erasure for inactive customers. The KPIs do not use the erased columns and are unaffected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cartlake.entities import CUSTOMERS
from cartlake.functions.times import utc_date
from cartlake.jobs import job
from cartlake.operators.joins import join_skewed
from cartlake.plans.views import PURCHASED_AT
from cartlake.sources import storage
from cartlake.sources.lake import Lake, table_path

CUTOFF_DATE = date(2023, 1, 1)
PERSON_ID_COLUMN = "customer_unique_id"
ERASED_COLUMNS = (PERSON_ID_COLUMN, "customer_zip_code_prefix", "customer_city")


def expired_accounts(
    customers: DataFrame, last_purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Return accounts whose ``last_purchase`` is before the cutoff, unless they share a person id with an active account.

    Accounts without purchases are neither active nor expired. Person ids are matched directly, not transitively.
    """
    accounts = join_skewed(
        customers.select("customer_id", PERSON_ID_COLUMN).distinct(),
        last_purchases,
        "customer_id",
    )
    is_active = utc_date("last_purchase") >= cutoff
    active_person_ids = (
        accounts.filter(is_active & (col(PERSON_ID_COLUMN) != ""))
        .select(PERSON_ID_COLUMN, lit(1).alias("active"))
        .distinct()
    )
    inactive_accounts = join_skewed(
        accounts.filter(~is_active), active_person_ids, PERSON_ID_COLUMN, "left"
    ).groupBy("customer_id", "last_purchase")
    return (
        inactive_accounts.agg(count("active").alias("active"))
        .filter(col("active") == 0)
        .drop("active")
    )


@job
def customer_data_expiry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Copy the customers, nulling the person id, zip code and city of expired accounts, and log those accounts.

    The source is not modified. The new table is marked as verified once its row count matches the source.
    """
    lake = Lake.open(spark, data_dir)
    folder = f"{storage.resolve_output_folder(spark, output)}/customer_expiry"
    storage.require_disjoint_paths(
        spark, table_path(spark, data_dir, CUSTOMERS), folder
    )
    last_purchases = lake.orders.groupBy("customer_id").agg(
        F.max(PURCHASED_AT).alias("last_purchase")
    )
    last_purchases = storage.materialize(last_purchases, "last-purchases")
    audit_log = storage.overwrite(
        expired_accounts(lake.customers, last_purchases, cutoff),
        f"{folder}/expired_accounts",
    )

    def with_expired_flag(df: DataFrame) -> DataFrame:
        expired = audit_log.select("customer_id", lit(True).alias("is_expired"))
        return join_skewed(df, expired, "customer_id", "left").fillna(
            {"is_expired": False}
        )

    redacted = with_expired_flag(lake.customers).withColumns(
        {name: when(~col("is_expired"), col(name)) for name in ERASED_COLUMNS}
    )
    customers = storage.overwrite(
        redacted.select(*CUSTOMERS.columns), f"{folder}/customers"
    )
    storage.verify_row_count(
        spark, f"{folder}/customers", customers.count(), lake.customers.count()
    )
    return with_expired_flag(
        join_skewed(customers, last_purchases, "customer_id", "left")
    )
