"""Streaming aggregates that account for late-arriving sales and overturned review verdicts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    expr,
    lit,
    try_divide,
    window,
)

from tillwatch.functions.fraud import fraud_measures, is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY, MONEY_TOTAL, money_total, to_score, total
from tillwatch.functions.times import calendar_date, interval_literal
from tillwatch.jobs import job
from tillwatch.operators.columns import union_labelled
from tillwatch.operators.joins import build_range_filter
from tillwatch.operators.ranking import rank_descending
from tillwatch.plans.transactions import fraud_flags
from tillwatch.plans.verdicts import get_latest_verdicts, supersedes
from tillwatch.scratch import materialize
from tillwatch.sources import layouts
from tillwatch.sources.batch_tables import (
    BatchTable,
    SnapshotTable,
    UpsertTable,
    SummedTable,
)
from tillwatch.sources.tables import Data, Sources
from tillwatch.streaming.runner import DeduplicatedTable, StreamJob, enrich_transactions

_FRAUD_MEASURES_SCHEMA = f"transactions bigint, frauds bigint, fraud_loss {MONEY_TOTAL}"
_DAILY_TOTALS_SCHEMA = f"merchant_id bigint, sale_date date, total_amount {MONEY_TOTAL}, {_FRAUD_MEASURES_SCHEMA}"


class CategoryIndicators(StreamJob):
    """Maintains the four dashboard KPIs for each category."""

    feeds = (layouts.RECORDS,)

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._seen = DeduplicatedTable(
            self.spark, f"{folder}/seen", "transaction_id bigint"
        )
        self._totals = UpsertTable(
            self.spark,
            f"{folder}/indicators",
            f"categoria string, capital_auditado {MONEY_TOTAL}, volumen_operaciones bigint, "
            "incidentes_confirmados bigint, score_sum decimal(26,4), scores bigint",
            keys=["categoria"],
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        sources = self.sources
        new_rows = self._seen.admit(batch, batch_no, "transaction_id")
        score = to_score("anomaly_score")
        deltas = (
            enrich_transactions(
                new_rows,
                sources.amounts,
                sources.scores,
                sources.flags,
                sources.categories,
            )
            .groupBy(col("category").alias("categoria"))
            .agg(
                money_total("monto").alias("capital_auditado"),
                count("*").alias("volumen_operaciones"),
                total("fraud_indicator").alias("incidentes_confirmados"),
                total(score).alias("score_sum"),
                count(score).alias("scores"),
            )
        )
        self._totals.add(materialize(deltas), batch_no)

    def result(self) -> DataFrame:
        mean_score = try_divide(col("score_sum").cast("double"), "scores")
        kpis = self._totals.read().withColumn("riesgo_promedio", mean_score)
        return kpis.drop("score_sum", "scores")


class MerchantWindows(StreamJob):
    """Aggregates fraud per merchant in sliding windows and reports those reaching ``min_frauds``."""

    feeds = (layouts.METADATA,)
    length = "1 hour"
    slide = "15 minutes"
    min_frauds = 2

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._seen = DeduplicatedTable(
            self.spark, f"{folder}/seen", layouts.METADATA.ddl
        )
        self._windows = UpsertTable(
            self.spark,
            f"{folder}/windows",
            f"merchant_id bigint, window_start timestamp_ntz, {_FRAUD_MEASURES_SCHEMA}",
            keys=["merchant_id", "window_start"],
            sort_by="window_start",
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        new_rows = self._seen.admit(batch.dropna(), batch_no, "transaction_id")
        deltas = materialize(
            enrich_transactions(
                new_rows, self.sources.amounts, fraud_flags(self.sources)
            )
            .withColumn("window", window("transaction_ts", self.length, self.slide))
            .groupBy("merchant_id", col("window.start").alias("window_start"))
            .agg(*fraud_measures())
        )
        range_filter = build_range_filter(deltas, "window_start")
        self._windows.add(deltas, batch_no, range_filter)

    def result(self) -> DataFrame:
        return self._windows.read().filter(col("frauds") >= self.min_frauds)


class ReviewedLosses(StreamJob):
    """Ranks merchants by the fraud losses confirmed by the latest review verdicts."""

    feeds = (layouts.REVIEWS,)

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self.verdicts = UpsertTable(
            self.spark,
            f"{folder}/verdicts",
            "transaction_id bigint, reviewed_at timestamp_ntz, review_id bigint, verdict int, "
            f"merchant_id bigint, monto {MONEY}",
            keys=["transaction_id"],
        )
        self._ranking = SnapshotTable(
            self.spark,
            f"{folder}/ranking",
            f"merchant_id bigint, frauds bigint, fraud_loss {MONEY_TOTAL}, loss_rank bigint",
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        incoming = materialize(get_latest_verdicts(batch))
        range_filter = build_range_filter(incoming, "transaction_id")
        existing = materialize(self.verdicts.matching(incoming, batch_no, range_filter))
        upserts = materialize(
            incoming.alias("offered")
            .join(existing.alias("stored"), "transaction_id", "left")
            .filter(supersedes("offered", "stored"))
            .select("offered.*")
        )
        self.verdicts.write(
            enrich_transactions(upserts, self.sources.metadata, self.sources.amounts),
            batch_no,
        )

        # Verdicts are stored with their merchant and amount, so they can be retracted exactly.
        current = self.verdicts.batch(batch_no)
        superseded = existing.join(current, "transaction_id", "semi")
        deltas = self._losses(current, sign=1).union(self._losses(superseded, sign=-1))
        losses = (
            self._ranking.read(before=batch_no)
            .drop("loss_rank")
            .unionByName(deltas)
            .groupBy("merchant_id")
            .agg(
                F.sum("frauds").alias("frauds"),
                money_total("fraud_loss").alias("fraud_loss"),
            )
            .filter(col("frauds") > 0)
        )
        # A single loss can change every rank, so each batch writes a full snapshot.
        ranked = rank_descending(losses, "fraud_loss").withColumnRenamed(
            "rank", "loss_rank"
        )
        self._ranking.write(ranked, batch_no)

    def result(self) -> DataFrame:
        return self._ranking.read()

    @staticmethod
    def _losses(verdicts: DataFrame, sign: int) -> DataFrame:
        return verdicts.filter(
            is_fraud("verdict") & all_not_null("merchant_id")
        ).select(
            "merchant_id",
            lit(sign).alias("frauds"),
            (col("monto") * sign).alias("fraud_loss"),
        )


class DailyClose(StreamJob):
    """Publishes each day's merchant totals once and never restates them.

    A day closes when enough merchants report an event time at least ``grace`` past its end: 10%
    of those reporting in a batch, and no fewer than ``quorum``. A single terminal with clock skew
    therefore cannot close a day, and closing is independent of processing time. Late sales for a
    closed day go to ``corrections``. Sales with a null merchant or timestamp are dropped.
    """

    feeds = (layouts.METADATA,)
    grace = timedelta(hours=24)
    quorum = 3

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._seen = DeduplicatedTable(
            self.spark, f"{folder}/seen", layouts.METADATA.ddl
        )
        self._clock = SnapshotTable(self.spark, f"{folder}/clock", "open_from date")
        self._votes = SnapshotTable(
            self.spark, f"{folder}/votes", "merchant_id bigint, open_from date"
        )
        self._accrued = SummedTable(
            self.spark,
            f"{folder}/accrued",
            _DAILY_TOTALS_SCHEMA,
            ["merchant_id", "sale_date"],
            "sale_date",
        )
        self.published = BatchTable(
            self.spark, f"{folder}/published", _DAILY_TOTALS_SCHEMA
        )
        self.corrections = BatchTable(
            self.spark,
            f"{folder}/corrections",
            f"{layouts.METADATA.ddl}, sale_date date, monto {MONEY}, fraud_indicator int",
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        new_rows = self._seen.admit(batch.dropna(), batch_no, "transaction_id")
        sales = enrich_transactions(new_rows, self.sources.amounts, self.sources.flags)
        sales = materialize(
            sales.withColumn("sale_date", calendar_date("transaction_ts"))
        )
        previous_watermark = self._open_from(batch_no)
        was_open = col("sale_date") >= previous_watermark.isoformat()
        self.corrections.write(sales.filter(~was_open), batch_no)
        self._accrued.write(self._totals(sales.filter(was_open)), batch_no)

        watermark = max(previous_watermark, self._vote(new_rows, batch_no))
        self._clock.write_row(batch_no, open_from=watermark.isoformat())
        # Read the stored watermark back so a retried batch closes the same days as its first run.
        is_closing = was_open & (
            col("sale_date") < self._open_from(batch_no + 1).isoformat()
        )
        self.published.write(self._accrued.read().filter(is_closing), batch_no)

    def result(self) -> DataFrame:
        """Return totals by ``status`` (published, correction or open), counting each sale once."""
        is_open = (
            col("sale_date")
            >= self._open_from(self.published.next_batch_no()).isoformat()
        )
        totals_by_status = {
            "published": self.published.read(),
            "correction": self._totals(self.corrections.read()),
            "open": self._accrued.read().filter(is_open),
        }
        return union_labelled(totals_by_status, "status")

    def _vote(self, new_rows: DataFrame, batch_no: int) -> date:
        """Compute a candidate watermark (first open day) from each merchant's latest sale.

        Without a quorum, return ``date.min`` and carry the merchant watermarks to the next batch.
        """
        row_watermark = calendar_date(
            col("transaction_ts") - interval_literal(self.grace)
        )
        merchant_watermarks = materialize(
            self._votes.read(before=batch_no)
            .union(new_rows.select("merchant_id", row_watermark))
            .groupBy("merchant_id")
            .agg(F.max("open_from").alias("open_from"))
        )
        latest_watermarks = merchant_watermarks.orderBy(desc("open_from")).take(
            self.quorum
        )
        has_quorum = len(latest_watermarks) == self.quorum
        self._votes.write(merchant_watermarks.filter(lit(not has_quorum)), batch_no)
        if not has_quorum:
            return date.min
        p90 = expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY unix_date(open_from))")
        p90_date = merchant_watermarks.agg(
            date_from_unix_date(p90.cast("int"))
        ).first()[0]
        return min(p90_date, latest_watermarks[-1].open_from)

    def _open_from(self, batch_no: int) -> date:
        """Return the watermark (first open day) at the start of a batch."""
        watermark_row = self._clock.read(before=batch_no).first()
        return watermark_row.open_from if watermark_row else date.min

    @staticmethod
    def _totals(sales: DataFrame) -> DataFrame:
        return sales.groupBy("merchant_id", "sale_date").agg(
            money_total("monto").alias("total_amount"), *fraud_measures()
        )


@job
def stream_dashboard_kpis(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Update the four dashboard KPIs per category as sales arrive."""
    return CategoryIndicators.replay(spark, data, target)


@job
def stream_merchant_windows(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Monitor fraud per merchant in one-hour sliding windows to detect ongoing attacks."""
    return MerchantWindows.replay(spark, data, target)


@job
def stream_reviewed_losses(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Maintain a live ranking of confirmed fraud losses, retracting overturned verdicts."""
    return ReviewedLosses.replay(spark, data, target)


@job
def stream_close_daily_totals(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Publish each day's merchant totals once, and route late-arriving sales to corrections."""
    return DailyClose.replay(spark, data, target)
