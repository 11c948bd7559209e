"""Parse the published hourly storm index (Dst) from monthly HTML pages with one line per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.feeds import filter_successful_responses
from magnetide.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    to_utc_month,
    shift,
    slot_start,
)
from magnetide.functions.values import split_lines, strip
from magnetide.operators.ordering import exclusive_prefix_sum

# Values of this magnitude or more mark an hour as missing.
MISSING_VALUE_THRESHOLD = 9000

_HTML_TAG_PATTERN = r"<[^>]+>"
_DAY_PATTERN = r"^\d{1,2}([\s-]|\z)"
_DAY_WITH_VALUES_PATTERN = r"^\d{1,2}\s+(-?\d+\s+){4}"
_INTEGER_PATTERN = r"-?\d+"


def _explode_page_lines(payloads: DataFrame) -> DataFrame:
    lines = split_lines(F.regexp_replace("body", _HTML_TAG_PATTERN, " "))
    return (
        filter_successful_responses(payloads, "dst")
        .filter(F.col("page_month").isNotNull())
        .select(
            "payload_id", "fetched_at", "page_month", F.explode(lines).alias("line")
        )
        .withColumn("line", strip(F.col("line")))
    )


def parse_pages(payloads: DataFrame) -> DataFrame:
    """Parse pages into one `payload_id, fetched_at, ts, dst` row per hourly value.

    Missing values are dropped without shifting the timestamps of later values.
    """
    day_of_month = F.get("numbers", 0).try_cast("int")
    day = F.date_add(F.trunc("page_month", "month"), day_of_month - 1)
    hourly_values = F.posexplode(F.slice("numbers", 2, HOURS_PER_DAY)).alias(
        "hour", "value"
    )
    epoch_hour = F.unix_date("day").cast("long") * HOURS_PER_DAY + F.col("hour")
    dst = F.col("value").try_cast("int")
    return (
        _explode_page_lines(payloads)
        .filter(F.col("line").rlike(_DAY_WITH_VALUES_PATTERN))
        .withColumn("numbers", F.regexp_extract_all("line", F.lit(_INTEGER_PATTERN), 0))
        .filter(day_of_month.between(1, F.dayofmonth(F.last_day("page_month"))))
        .select("payload_id", "fetched_at", day.alias("day"), hourly_values)
        .filter((dst > -MISSING_VALUE_THRESHOLD) & (dst < MISSING_VALUE_THRESHOLD))
        .select(
            "payload_id",
            "fetched_at",
            slot_start(epoch_hour, HOUR).alias("ts"),
            dst.alias("dst"),
        )
    )


def find_rejected_lines(payloads: DataFrame) -> DataFrame:
    """Return unparseable lines that start with a day number, usually due to missing separators."""
    line = F.col("line")
    return _explode_page_lines(payloads).filter(
        line.rlike(_DAY_PATTERN) & ~line.rlike(_DAY_WITH_VALUES_PATTERN)
    )


def get_recent_hourly_dst(payloads: DataFrame, hours: int = 72) -> DataFrame:
    """Return the last `hours` hours of Dst values for each poll (`fetched_at`).

    Only the pages for the month of the poll and the previous month are used.
    """
    fetch_month = to_utc_month("fetched_at")
    is_recent_page = F.trunc("page_month", "month").between(
        F.add_months(fetch_month, -1), fetch_month
    )
    # Pre-aggregate duplicates so the window sort stays small when a poll is ingested many times.
    row_offset = exclusive_prefix_sum(
        "count", Window.partitionBy("fetched_at").orderBy("ts", "dst")
    )
    positions = F.sequence(F.col("earlier") + 1, F.col("earlier") + F.col("count"))
    return (
        parse_pages(payloads.filter(is_recent_page))
        .filter(F.col("ts") >= shift("fetched_at", -hours * HOUR))
        .groupBy("fetched_at", "ts", "dst")
        .count()
        .withColumn("earlier", row_offset)
        .withColumn("position", F.explode(positions.cast("array<int>")))
        .select("fetched_at", "position", "ts", "dst")
    )


def _aggregate_by_hour(dst_values: DataFrame, n_payloads: Column) -> DataFrame:
    return (
        dst_values.groupBy("ts")
        .agg(
            F.max(F.struct("fetched_at", "payload_id", "dst")).alias("latest"),
            n_payloads.alias("n_payloads"),
            F.min("dst_min").alias("dst_min"),
            F.max("dst_max").alias("dst_max"),
        )
        .select("ts", "latest.*", "n_payloads", "dst_min", "dst_max")
    )


def get_latest_hourly_dst(payloads: DataFrame) -> DataFrame:
    """Return the latest `dst` per hour, with the payload count and min/max across revisions."""
    dst_values = parse_pages(payloads).withColumns(
        {"dst_min": F.col("dst"), "dst_max": F.col("dst")}
    )
    return _aggregate_by_hour(dst_values, F.count_distinct("payload_id"))


def merge_revisions(hourly_dst: DataFrame) -> DataFrame:
    """Merge `get_latest_hourly_dst` results computed from disjoint sets of payloads."""
    return _aggregate_by_hour(hourly_dst, F.sum("n_payloads"))
