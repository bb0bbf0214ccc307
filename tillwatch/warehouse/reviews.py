"""Apply review verdicts to previously stored fraud flags and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import money_total
from tillwatch.functions.times import calendar_date
from tillwatch.jobs import job
from tillwatch.operators.columns import fill_null_flags
from tillwatch.operators.joins import build_range_filter, lookup_join
from tillwatch.plans.transactions import get_dated_sales, fraud_flags, transactions
from tillwatch.plans.verdicts import get_latest_verdicts, supersedes
from tillwatch.scratch import materialize, scratch_path
from tillwatch.sources.batch_tables import BatchTable, UpsertTable, split_into_batches
from tillwatch.sources.layouts import REVIEWS
from tillwatch.sources.tables import Data, Sources


class FraudFlags:
    """Per-transaction fraud flags stored under ``folder``. A merge writes only the updated rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.flags = UpsertTable(
            spark,
            f"{folder}/flags",
            "transaction_id bigint, customer_id bigint, original_flag int, es_fraude int, "
            "review_id bigint, reviewed_at timestamp_ntz",
            keys=["transaction_id"],
        )
        self.quarantine = BatchTable(spark, f"{folder}/unmatched_reviews", REVIEWS.ddl)

    def initialize(self, sources: Sources) -> None:
        """Write the original source flags, unless the table is already initialized."""
        original_flags = fill_null_flags(
            transactions(sources.records, sources.flags), "fraud_indicator"
        )
        initial_columns = {
            "original_flag": col("fraud_indicator"),
            "es_fraude": col("fraud_indicator"),
            "review_id": lit(None),
            "reviewed_at": lit(None),
        }
        self.flags.write(original_flags.withColumns(initial_columns), batch_no=0)

    def merge(self, reviews: DataFrame) -> None:
        """Apply verdicts newer than the stored ones, and quarantine reviews of unknown transactions."""
        batch_no = self.flags.next_batch_no()
        range_filter = build_range_filter(reviews, "transaction_id")
        stored_flags = materialize(self.flags.matching(reviews, batch_no, range_filter))
        updates = (
            stored_flags.alias("stored")
            .join(get_latest_verdicts(reviews).alias("offered"), "transaction_id")
            .filter(supersedes("offered", "stored"))
            .select(
                "transaction_id",
                "customer_id",
                "original_flag",
                col("verdict").alias("es_fraude"),
                "offered.review_id",
                "offered.reviewed_at",
            )
        )
        self.flags.write(updates, batch_no)
        unmatched_reviews = lookup_join(
            reviews.distinct(), stored_flags, "transaction_id", "anti"
        )
        self.quarantine.write(
            unmatched_reviews.subtract(self.quarantine.read()), batch_no
        )


@job
def merge_fraud_reviews(
    spark: SparkSession, data: Data, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the original fraud flags, then merge the reviews into them batch by batch."""
    sources = Sources.open(spark, data)
    flag_store = FraudFlags(spark, target or scratch_path(spark, "fraud-flags"))
    flag_store.initialize(sources)
    for batch in split_into_batches(sources.reviews, batches):
        flag_store.merge(batch)
    return flag_store.flags.read()


@job
def restate_daily_losses(spark: SparkSession, data: Data) -> DataFrame:
    """Return each merchant and date whose published fraud count or loss changes after reviews."""
    sources = Sources.open(spark, data)
    verdicts = get_latest_verdicts(sources.reviews).select("transaction_id", "verdict")
    is_fraud_before = is_fraud()
    is_fraud_after = is_fraud(coalesce("verdict", "fraud_indicator"))
    return (
        get_dated_sales(sources, sources.amounts, fraud_flags(sources), verdicts)
        .filter(all_not_null("merchant_id") & (is_fraud_before | is_fraud_after))
        .groupBy("merchant_id", calendar_date("transaction_ts").alias("sale_date"))
        .agg(
            count_if(is_fraud_before).alias("frauds_before"),
            count_if(is_fraud_after).alias("frauds_after"),
            money_total(when(is_fraud_before, col("monto"))).alias("loss_before"),
            money_total(when(is_fraud_after, col("monto"))).alias("loss_after"),
        )
        .filter(
            (col("frauds_before") != col("frauds_after"))
            | (col("loss_before") != col("loss_after"))
        )
    )
