"""Review verdicts, which correct a transaction's fraud flag days or weeks after it was booked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillwatch.functions.nulls import all_not_null


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` per transaction, by review time, then review ID."""
    review = struct("reviewed_at", "review_id", col("fraud_indicator").alias("verdict"))
    return (
        reviews.filter(all_not_null("fraud_indicator", "reviewed_at"))
        .groupBy("transaction_id")
        .agg(F.max(review).alias("latest"))
        .select("transaction_id", "latest.*")
    )


def supersedes(source_alias: str, target_alias: str) -> Column:
    """Check whether the source table's verdict is newer than the target table's, if any."""

    def version_key(alias: str) -> Column:
        return struct(f"{alias}.reviewed_at", f"{alias}.review_id")

    return version_key(source_alias) > version_key(target_alias)
