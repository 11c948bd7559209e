"""Streaming jobs that ingest files and feed responses, handling late and duplicate data.

Lateness is unbounded, so a watermark could never evict rows from Spark's state store. The output
table holds the state instead: each micro-batch is merged into the affected partitions and reduced
to one row per key with an order-independent aggregation.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.feeds.news import (
    ArticleFilterPolicy,
    parse_articles,
    filter_relevant_articles,
)
from magnetide.feeds.storm_index import get_latest_hourly_dst, merge_revisions
from magnetide.sources.iaga import COMPONENTS, parse_minute_files
from magnetide.sources.store import TableLayout
from magnetide.streaming.job import LiveJob


class CollectorJob(LiveJob):
    layout: TableLayout

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.collected = self.table("collected", self.layout)

    @abstractmethod
    def extract(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into rows for the output table."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate table rows to one row per key."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.collected.fold(self.extract(batch_df), self.combine, batch_id)

    def result(self) -> DataFrame:
        return self.collected.read()


class IagaIngestJob(CollectorJob):
    """Ingests a stream of IAGA-2002 files, keeping the latest record per station and timestamp."""

    layout = TableLayout.daily("""
        station string, ts timestamp, file_path string, x double, y double, z double, g double,
        h double, n_deliveries bigint, landed_at timestamp, line_no int
        """)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_minute_files(stream)

    def extract(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("n_deliveries", F.lit(1))

    def combine(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("landed_at", "file_path", "line_no", *COMPONENTS))
        return (
            df.groupBy("station", "ts")
            .agg(latest.alias("latest"), F.sum("n_deliveries").alias("n_deliveries"))
            .select("station", "ts", "latest.*", "n_deliveries")
        )


class StormIndexJob(CollectorJob):
    """Maintains the latest revision of each hourly storm index (Dst) value across feed polls."""

    layout = TableLayout.monthly(
        """
        ts timestamp, dst int, payload_id bigint, n_payloads bigint, dst_min int, dst_max int,
        fetched_at timestamp
        """,
        ["ts"],
        "ts",
    )

    def extract(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_hourly_dst(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_revisions(df)


class NewsArchiveJob(CollectorJob):
    """Archives relevant articles, deduplicating by URL and keeping the first version seen.

    An article stays in the monthly partition it was first written to, so a poll rewrites only
    the partitions containing the articles it returned.
    """

    layout = TableLayout.monthly(
        """
        url string, title string, published_at string, source string, first_seen timestamp,
        last_seen timestamp, n_payloads bigint, payload_id bigint, filed_at timestamp
        """,
        ["url"],
        "filed_at",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: ArticleFilterPolicy = ArticleFilterPolicy(),
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_articles(stream)

    def extract(self, batch_df: DataFrame) -> DataFrame:
        seen_at = F.col("fetched_at")
        existing_articles = self.collected.read().select("url", "filed_at")
        return (
            filter_relevant_articles(batch_df, self.policy)
            .withColumns(
                {"first_seen": seen_at, "last_seen": seen_at, "n_payloads": F.lit(1)}
            )
            .join(existing_articles, "url", "left")
            .withColumn("filed_at", F.coalesce("filed_at", seen_at))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        earliest = F.min(
            F.struct("first_seen", "payload_id", "title", "published_at", "source")
        )
        return (
            df.groupBy("url")
            .agg(
                earliest.alias("first"),
                F.max("last_seen").alias("last_seen"),
                F.sum("n_payloads").alias("n_payloads"),
                F.min("filed_at").alias("filed_at"),
            )
            .select("url", "first.*", "last_seen", "n_payloads", "filed_at")
        )
