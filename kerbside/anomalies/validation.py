"""Evaluate the anomaly detectors against the control room's disruption log."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnOrName
from kerbside.functions.times import add_seconds
from kerbside.operators.ordering import Ordering
from kerbside.sources.scratch import materialize

ANOMALY_KINDS = ("detour", "breakdown", "crawl")

_SPAN_COLUMNS = ["kind", "vehicle_id", "start_time", "end_time"]
# Start events sort before end events on ties, so spans that share an endpoint overlap.
_SWEEP_ORDERING = Ordering(
    keys=["kind", "vehicle_id"], order=["time", "closes", "span"]
)


def build_alert_spans(
    off_route: DataFrame, stalls: DataFrame, slow_legs: DataFrame
) -> DataFrame:
    """Union the three detectors' outputs as time spans labelled with ``kind`` and vehicle."""

    def to_spans(
        df: DataFrame, kind: str, start: ColumnOrName, end: ColumnOrName
    ) -> DataFrame:
        return df.select(F.lit(kind), "vehicle_id", start, end).toDF(*_SPAN_COLUMNS)

    detector_spans = [
        to_spans(off_route, "detour", "read_time", "read_time"),
        to_spans(stalls, "breakdown", "start_time", "end_time"),
        to_spans(
            slow_legs,
            "crawl",
            "depart_time",
            add_seconds("depart_time", F.col("travel_s")),
        ),
    ]
    return reduce(DataFrame.union, detector_spans)


def compute_alert_agreement(alerts: DataFrame, disruption_log: DataFrame) -> DataFrame:
    """Compute precision and recall per kind, matching alerts to log entries by vehicle and overlap.

    A single sweep over the span endpoints avoids a range join. A span's overlap count is the number
    of spans from the other input that start by its end, minus those that end before its start.
    """
    log_entries = (
        disruption_log.select(*_SPAN_COLUMNS)
        .dropna()
        .filter(F.col("start_time") <= F.col("end_time"))
    )
    spans = materialize(
        alerts.withColumn("is_alert", F.lit(True))
        .union(log_entries.distinct().withColumn("is_alert", F.lit(False)))
        .withColumn("span", F.monotonically_increasing_id())
    )
    endpoints = F.posexplode(F.array("start_time", "end_time")).alias("closes", "time")
    events = _SWEEP_ORDERING.prepare(spans.dropna().select("*", endpoints))

    is_alert = F.col("is_alert")
    is_end = F.col("closes") == 1
    for side, side_filter in (("alerts", is_alert), ("entries", ~is_alert)):
        events = _SWEEP_ORDERING.with_running_sum(
            events, f"{side}_opened", (side_filter & ~is_end).cast("int")
        )
        events = _SWEEP_ORDERING.with_running_sum(
            events, f"{side}_closed", (side_filter & is_end).cast("int")
        )

    def get_signed_count(side: str) -> Column:
        return F.when(is_end, F.col(f"{side}_opened")).otherwise(
            -F.col(f"{side}_closed")
        )

    overlap_count = F.sum(
        F.when(is_alert, get_signed_count("entries")).otherwise(
            get_signed_count("alerts")
        )
    )
    match_flags = events.groupBy("span").agg((overlap_count > 0).alias("matched"))
    kinds = alerts.sparkSession.range(1).select(
        F.explode(F.lit(list(ANOMALY_KINDS))).alias("kind")
    )
    counts = (
        spans.join(match_flags, "span", "left")
        .groupBy("kind")
        .agg(
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & F.col("matched")).alias("confirmed"),
            F.count_if(~is_alert).alias("entries"),
            F.count_if(~is_alert & F.col("matched")).alias("found"),
        )
    )
    match_rates = {
        "confirmed_share": F.try_divide("confirmed", "alerts"),
        "found_share": F.try_divide("found", "entries"),
    }
    return kinds.join(counts, "kind", "left").fillna(0).withColumns(match_rates)
