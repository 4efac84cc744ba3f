"""Streaming jobs that process interaction reports by event time.

Lateness is determined per row from its event and arrival timestamps. A watermark would make it
depend on batch boundaries, and one far-future report would cause later on-time ones to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes
from rxweave.functions.times import HOURS_PER_WEEK, epoch_seconds, hours, week_start
from rxweave.sources.tables import SCHEMAS
from rxweave.streaming.job import StreamJob
from rxweave.workspace import materialize

# Maximum delay from event time to arrival, and maximum event-time gap between matching reports.
ALLOWED_LATENESS_HOURS = HOURS_PER_WEEK
MATCH_WINDOW_HOURS = HOURS_PER_WEEK

_PAIR_COLUMNS = ["drug_a", "drug_b"]


def get_rejection_reason() -> Column:
    """Return the rejection reason for an interaction report, or null if it is valid."""
    return (
        F.when(~has_codes("drug1", "drug2"), "missing_code")
        .when(F.isnull("reported_at"), "missing_time")
        .when(
            F.col("received_at") - F.col("reported_at") > hours(ALLOWED_LATENESS_HOURS),
            "late",
        )
    )


class WeeklyDrugReports(StreamJob):
    """Counts reports per drug and week. Batches write increments, so no streaming state builds up."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = self.table(
            "counts",
            "week_start date, drug string, reports bigint",
            key=["week_start", "drug"],
            merge={"reports": F.sum},
        )
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['interactions']}, reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("reason", get_rejection_reason())

    def apply(self, batch: DataFrame, tag: str) -> None:
        self.quarantine.add(batch.filter(F.isnotnull("reason")), tag)
        increments = (
            batch.filter(F.isnull("reason"))
            .withColumn("drug", F.explode(F.array_distinct(F.array("drug1", "drug2"))))
            .groupBy(week_start("reported_at").alias("week_start"), "drug")
            .agg(F.count("*").alias("reports"))
        )
        self.counts.add(increments, tag)

    def result(self) -> DataFrame:
        return self.counts.read()


class ReciprocalReports(StreamJob):
    """Confirms a pair once it is reported in both directions within :data:`MATCH_WINDOW_HOURS`.

    A stream self-join would grow quadratically for frequently reported interactions. Instead,
    event time is split into tumbling windows (periods) of that length, and only the first and last
    report per pair, direction and period are kept, which is enough to find the earliest match. The
    stream must be in arrival order, because a period is evicted once no on-time report can match it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.confirmed = self.table(
            "confirmed",
            "drug_a string, drug_b string, confirmed_at timestamp_ntz",
            key=_PAIR_COLUMNS,
            merge={"confirmed_at": F.min},
        )
        self.open_periods = self.table(
            "open-periods",
            "drug_a string, drug_b string, forward boolean, period bigint, "
            "first_at timestamp_ntz, last_at timestamp_ntz",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_reports = stream.filter(
            get_rejection_reason().isNull() & (F.col("drug1") != F.col("drug2"))
        )
        return valid_reports.select(
            F.least("drug1", "drug2").alias("drug_a"),
            F.greatest("drug1", "drug2").alias("drug_b"),
            (F.col("drug1") < F.col("drug2")).alias("forward"),
            F.floor(epoch_seconds("reported_at") / (MATCH_WINDOW_HOURS * 3600)).alias(
                "period"
            ),
            F.col("reported_at").alias("first_at"),
            F.col("reported_at").alias("last_at"),
            "received_at",
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        periods = materialize(
            self.open_periods.read()
            .unionByName(batch.drop("received_at"))
            .groupBy(*_PAIR_COLUMNS, "forward", "period")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )
        self.confirmed.add(_find_earliest_matches(periods), tag)
        latest_arrival = batch.agg(F.max("received_at")).scalar()
        is_expired = latest_arrival - F.col("last_at") > hours(
            ALLOWED_LATENESS_HOURS + MATCH_WINDOW_HOURS
        )
        self.open_periods.replace(periods.filter(~is_expired.eqNullSafe(True)), tag)

    def result(self) -> DataFrame:
        return self.confirmed.read()


def _find_earliest_matches(periods: DataFrame) -> DataFrame:
    """Return the time of the earliest reciprocal match for each pair.

    A period's first report in one direction matches either a reverse report at or before it in the
    same period, or the previous period's last reverse report if that is within the match window.
    """
    current_and_next_period = F.explode(F.array(F.col("period"), F.col("period") + 1))
    is_current = F.col("period") == F.col("seen_from")
    candidates = []
    for in_direction in (F.col("forward"), ~F.col("forward")):
        first_at = F.min(F.when(in_direction & is_current, F.col("first_at")))
        first_reverse_at = F.min(F.when(~in_direction & is_current, F.col("first_at")))
        prev_reverse_at = F.max(F.when(~in_direction & ~is_current, F.col("last_at")))
        is_match = (first_reverse_at <= first_at) | (
            first_at - prev_reverse_at <= hours(MATCH_WINDOW_HOURS)
        )
        candidates.append(F.when(is_match, first_at))
    return (
        periods.withColumn("seen_from", current_and_next_period)
        .groupBy(*_PAIR_COLUMNS, "seen_from")
        .agg(F.least(*candidates).alias("matched_at"))
        .filter(F.isnotnull("matched_at"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.min("matched_at").alias("confirmed_at"))
    )
