"""Parse, filter and rank space-weather headlines from news search responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.feeds import filter_successful_responses
from magnetide.functions.values import (
    STRING_MARKER,
    contains_any,
    with_pushdown_barrier,
    mark_strings,
    parse_json,
    strip,
    unmark_strings,
)
from magnetide.operators.ordering import top_n_per_key

# Parse articles as raw strings first, so that a malformed article does not affect the others.
RESPONSE_SCHEMA = f"struct<{STRING_MARKER}articles: array<string>>"
ARTICLE_SCHEMA = (
    "title string, description string, url string, publishedAt string, source string"
)

# An article must mention one of these terms.
RELEVANT_TERMS = (
    "geomagnetic storm",
    "space weather",
    "solar flare",
    "coronal mass ejection",
    "cme",
    "solar wind",
    "kp index",
    "aurora borealis",
    "aurora australis",
    "magnetosphere",
    "sunspot",
)
# Terms that mark an article as entertainment or lifestyle.
OFF_TOPIC_TERMS = (
    "disney",
    "hulu",
    "podcast",
    "apartment",
    "fashion",
    "luxury",
    "travel",
    "movie",
    "thriller",
    "rent",
    "wellness",
    "festival",
)
# Articles from blocked domains are excluded; those from preferred domains rank first.
BLOCKED_DOMAINS = (
    "memeorandum.com",
    "decider.com",
    "kevinmd.com",
    "robbreport.com",
    "variety.com",
    "disneyparksblog.com",
    "coloradosun.com",
)
PREFERRED_DOMAINS = (
    "nasa.gov",
    "esa.int",
    "noaa.gov",
    "swpc.noaa.gov",
    "space.com",
    "livescience.com",
    "scientificamerican.com",
    "phys.org",
    "scitechdaily.com",
)
# Spanish display labels: topic tags mapped to their keywords (first match wins), then defaults.
TOPICS = {
    "Tormenta geomagnética": ("geomagnetic storm", "kp index"),
    "Erupción solar": ("solar flare",),
    "CME": ("coronal mass ejection", "cme"),
    "Aurora": ("aurora",),
}
DEFAULT_TOPIC = "Clima espacial"
UNKNOWN_SOURCE = "Fuente desconocida"
DEFAULT_SUMMARY = "Sin resumen disponible."


@dataclass(frozen=True)
class ArticleFilterPolicy:
    """Rules for filtering and ranking articles. All entries are lower-case substrings."""

    relevant_terms: Sequence[str] = RELEVANT_TERMS
    off_topic_terms: Sequence[str] = OFF_TOPIC_TERMS
    blocked_domains: Sequence[str] = BLOCKED_DOMAINS
    preferred_domains: Sequence[str] = PREFERRED_DOMAINS


def parse_articles(payloads: DataFrame) -> DataFrame:
    """Explode each complete response into one row per article, with a zero-based `position`."""
    article = F.col("article")
    raw_articles = parse_json(mark_strings(F.col("body")), RESPONSE_SCHEMA)[
        f"{STRING_MARKER}articles"
    ]
    source = F.from_json(article["source"], "name string")["name"]
    text_fields = {
        name: F.coalesce(article[name], F.lit(""))
        for name in ("title", "description", "url")
    }
    parsed_fields = with_pushdown_barrier(
        **{name: strip(text) for name, text in text_fields.items()},
        published_at=article["publishedAt"],
        source=F.coalesce(source, F.lit(UNKNOWN_SOURCE)),
    )
    return (
        filter_successful_responses(payloads, "news")
        .select(
            "payload_id",
            "fetched_at",
            F.posexplode(raw_articles).alias("position", "json"),
        )
        .filter(F.col("json").startswith("{"))
        .withColumn(
            "article", F.from_json(unmark_strings(F.col("json")), ARTICLE_SCHEMA)
        )
        .select("payload_id", "fetched_at", "position", parsed_fields)
    )


def _searchable_text() -> Column:
    return F.lower(F.concat_ws(" ", "title", "description"))


def filter_relevant_articles(
    articles: DataFrame, policy: ArticleFilterPolicy = ArticleFilterPolicy()
) -> DataFrame:
    """Filter articles by `policy`, then deduplicate by response and URL, keeping the first.

    Filtering runs first, so a rejected article does not suppress a later one with the same URL.
    """
    accepted = articles.filter(
        (F.col("title") != "")
        & (F.col("url") != "")
        & ~contains_any(F.lower("url"), policy.blocked_domains)
        & ~contains_any(_searchable_text(), policy.off_topic_terms)
        & contains_any(_searchable_text(), policy.relevant_terms)
    )
    return top_n_per_key(accepted, ["payload_id", "url"], ["position"], 1).drop("rank")


def build_digest(
    articles: DataFrame,
    policy: ArticleFilterPolicy = ArticleFilterPolicy(),
    items: int = 2,
    newest_first: bool = False,
) -> DataFrame:
    """Return the top `items` relevant articles per response, each with a topic `tag`.

    Articles are ranked by preferred domain first, then by publication date.
    """
    priority = F.when(
        contains_any(F.lower("url"), policy.preferred_domains), 0
    ).otherwise(1)
    published_at = F.coalesce("published_at", F.lit(""))
    order_by = [
        "priority",
        published_at.desc() if newest_first else published_at,
        "position",
    ]
    tags = (
        F.when(contains_any(_searchable_text(), terms), tag)
        for tag, terms in TOPICS.items()
    )
    candidates = filter_relevant_articles(articles, policy).withColumn(
        "priority", priority
    )
    return top_n_per_key(candidates, ["payload_id"], order_by, items).select(
        "payload_id",
        "rank",
        "priority",
        F.coalesce(*tags, F.lit(DEFAULT_TOPIC)).alias("tag"),
        "title",
        F.coalesce(F.nullif("description", F.lit("")), F.lit(DEFAULT_SUMMARY)).alias(
            "summary"
        ),
        "published_at",
        "url",
        "source",
    )
