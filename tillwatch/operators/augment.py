"""Replicate transactions into a longer history for volume testing the warehouse."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, lit, pmod, sequence

from tillwatch.functions.times import epoch_micros, periods_between, shift_days
from tillwatch.session import get_shuffle_partitions

# Volume test defaults: number of copies, unit of the id offset, and amount growth per copy.
COPIES = 15
STRIDE_UNIT = 50_000
AMOUNT_STEP = 0.005

_MAX_ID = 2**63 - 1
_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Augmentation:
    """Settings for replicating transactions.

    Copy ``i`` offsets ids by ``i * stride``, shifts timestamps by ``i * day_step`` days and scales
    amounts by ``1 + i * amount_step``. Copy 0 is the input, so the default of one copy leaves the
    data unchanged.
    """

    copies: int = 1
    stride: int = 0
    day_step: int = 1
    amount_step: float = AMOUNT_STEP

    def __post_init__(self) -> None:
        if self.copies < 1 or self.day_step < 1 or self.amount_step < 0:
            raise ValueError(
                "copies and day_step must be at least 1, and amount_step at least 0"
            )
        if self.stride % 2:
            raise ValueError(
                f"stride {self.stride} is odd: copies would change their card token"
            )

    @classmethod
    def fitting(
        cls, records: DataFrame, copies: int = COPIES, stride: int | None = None
    ) -> "Augmentation":
        """Validate ``stride`` against the ids in ``records``, or choose the smallest safe one."""
        if copies == 1:
            return cls()
        bounds = records.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        min_id, max_id = (bound or 0 for bound in bounds)
        id_range = max_id - min_id
        if stride is None:
            stride = (id_range // STRIDE_UNIT + 1) * STRIDE_UNIT
        if stride <= id_range:
            raise ValueError(f"stride {stride} must exceed the id range, {id_range}")
        if max_id + (copies - 1) * stride > _MAX_ID:
            raise ValueError(
                f"{copies} copies with stride {stride} overflow 64-bit ids"
            )
        return cls(copies, stride)

    def offset_id(self, transaction_id: Column, copy_no: Column) -> Column:
        return transaction_id + copy_no.cast("bigint") * self.stride

    def shift_micros(self, micros: Column, copy_no: Column) -> Column:
        return micros + copy_no * (self.day_step * _MICROS_PER_DAY)

    def scale_amount(self, amount: Column, copy_no: Column) -> Column:
        return amount * (1 + copy_no * self.amount_step)

    def apply(self, df: DataFrame, ts_col: str, amount_col: str) -> DataFrame:
        """Replicate every row without a shuffle, numbering the copies in ``copy_no``."""
        if self.copies == 1:
            return df.withColumn("copy_no", lit(0))
        copy_no = col("copy_no")
        exploded = df.withColumn(
            "copy_no", explode(sequence(lit(0), lit(self.copies - 1)))
        )
        return exploded.withColumns(
            {
                "transaction_id": self.offset_id(col("transaction_id"), copy_no),
                ts_col: shift_days(ts_col, copy_no * self.day_step),
                amount_col: self.scale_amount(col(amount_col), copy_no),
            }
        )

    def distinct_timestamps(self, df: DataFrame, ts_col: str) -> DataFrame:
        """Return the distinct non-null timestamps ``apply`` would give, without shuffling copies.

        Shifted timestamps can collide only if they are a whole number of steps apart. Within each
        such group, which has at most one timestamp per day, a timestamp is shifted only until it
        would collide with the next.
        """
        timestamps = df.select(ts_col).filter(col(ts_col).isNotNull()).distinct()
        if self.copies == 1:
            return timestamps
        step = timedelta(days=self.day_step)
        phase = pmod(epoch_micros(ts_col), lit(self.day_step * _MICROS_PER_DAY))
        next_ts = lead(ts_col).over(Window.partitionBy("_phase").orderBy(ts_col))
        num_shifts = least(
            periods_between(ts_col, next_ts, step), lit(self.copies)
        ).cast("int")
        # Set the partition count explicitly: adaptive execution cannot anticipate the explode.
        return (
            timestamps.withColumn("_phase", phase)
            .repartition(get_shuffle_partitions(df.sparkSession), "_phase")
            .withColumn("_shifts", num_shifts)
            .withColumn("copy_no", explode(sequence(lit(0), col("_shifts") - 1)))
            .select(shift_days(ts_col, col("copy_no") * self.day_step).alias(ts_col))
        )
