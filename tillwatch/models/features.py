"""Training cutoff and amount preprocessing shared by the models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillwatch.functions.times import timestamp_literal

# Models are trained on sales before this date and applied to sales on or after it.
TRAINING_CUTOFF = date(2024, 3, 1)

# Anything larger is a bar code that was scanned into the amount field.
_MAX_PLAUSIBLE_AMOUNT = 1e10


def is_before(cutoff: date) -> Column:
    return col("transaction_ts") < timestamp_literal(cutoff)


def charged_amount() -> Column:
    """Return the unrounded charge amount, or null for refunds, zeros and implausible values."""
    amount = col("transaction_amount")
    return when((amount > 0) & (amount < _MAX_PLAUSIBLE_AMOUNT), amount)
