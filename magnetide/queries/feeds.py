"""Queries on the ingested responses of the news, aurora and storm-index feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from magnetide.feeds import aurora, news, storm_index
from magnetide.plans.ingest import load_storm_index
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.products import ProductCatalog

# Blocked and preferred news domains for these queries.
NEWS_POLICY = news.ArticleFilterPolicy(
    blocked_domains=("gossipmill.example", "showbuzz.example"),
    preferred_domains=("heliodesk.example", "skyagency.example"),
)

# Explodes the JSON array `{array}`, with positions, from the successful responses of `{feed}`.
FEED_ITEMS_SQL = """
    SELECT payload_id, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item
    FROM (
        SELECT payload_id, try_cast({array} AS JSON[]) AS items
        FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS j FROM feed_payloads)
        WHERE feed = '{feed}' AND http_status = 200
    )
"""


def parse_news(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Parse the articles from each ingested news response."""
    return news.parse_articles(Dataset.at(spark, folder)["feed_payloads"]).drop(
        "fetched_at"
    )


_STRIPPED_FIELDS_SQL = ", ".join(
    rf"regexp_replace(coalesce(item->>'{name}', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS {name}"
    for name in ("title", "description", "url")
)
PARSE_NEWS_SQL = f"""
    SELECT payload_id, position, {_STRIPPED_FIELDS_SQL}, item->>'publishedAt' AS published_at,
           coalesce(item->>'$.source.name', '{news.UNKNOWN_SOURCE}') AS source
    FROM ({FEED_ITEMS_SQL.format(feed="news", array="j->'articles'")})
    WHERE json_type(item) = 'OBJECT'
"""


def filter_news(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the relevant articles in each news response, deduplicated by URL."""
    return news.filter_relevant_articles(parse_news(spark, folder), NEWS_POLICY)


FILTER_NEWS_SQL = f"""
    FROM ({PARSE_NEWS_SQL})
    WHERE title <> '' AND url <> ''
      AND NOT regexp_matches(lower(url), '(gossipmill|showbuzz)[.]example')
      AND NOT regexp_matches(lower(title || ' ' || description), '{"|".join(news.OFF_TOPIC_TERMS)}')
      AND regexp_matches(lower(title || ' ' || description), '{"|".join(news.RELEVANT_TERMS)}')
    QUALIFY position = min(position) OVER (PARTITION BY payload_id, url)
"""


def news_digest(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the top two relevant headlines from each news response, tagged by topic."""
    return news.build_digest(parse_news(spark, folder), NEWS_POLICY)


NEWS_DIGEST_SQL = f"""
    SELECT payload_id, row_number() OVER (
               PARTITION BY payload_id ORDER BY priority, coalesce(published_at, ''), position
           ) AS rank, priority,
           CASE WHEN regexp_matches(text, 'geomagnetic storm|kp index') THEN 'Tormenta geomagnética'
                WHEN contains(text, 'solar flare') THEN 'Erupción solar'
                WHEN regexp_matches(text, 'coronal mass ejection|cme') THEN 'CME'
                WHEN contains(text, 'aurora') THEN 'Aurora' ELSE 'Clima espacial' END AS tag,
           title, if(description = '', '{news.DEFAULT_SUMMARY}', description) AS summary,
           published_at, url, source
    FROM (
        SELECT *, lower(title || ' ' || description) AS text,
               if(regexp_matches(lower(url), '(heliodesk|skyagency)[.]example'), 0, 1) AS priority
        FROM ({FILTER_NEWS_SQL})
    ) QUALIFY rank <= 2
"""


def aurora_sightings(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Parse the first sightings in each aurora response into a common schema."""
    return aurora.parse_sightings(Dataset.at(spark, folder)["feed_payloads"])


_FIRST_ALIASES_SQL = ", ".join(
    f"""[value->>'$' FOR value IN json_extract(item, {[f"$.properties.{n}" for n in names]})
         IF value::TEXT NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{{}}')][1] AS {field}"""
    for field, names in aurora.ALIASES.items()
)
AURORA_SIGHTINGS_SQL = f"""
    SELECT payload_id, position, left(coalesce(text, ''), 280) AS text,
           coalesce(location, '{aurora.UNKNOWN_LOCATION}') AS location, created_at, image_url,
           try_cast(item->>'$.geometry.coordinates[1]' AS DOUBLE) AS lat,
           try_cast(item->>'$.geometry.coordinates[0]' AS DOUBLE) AS lon
    FROM (
        SELECT *, {_FIRST_ALIASES_SQL}
        FROM ({FEED_ITEMS_SQL.format(feed="aurora", array="coalesce(j->'features', j)")})
    ) WHERE position < 9
"""


def parse_dst_pages(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Parse the hourly values from each ingested page of the published Dst index."""
    dataset = Dataset.at(spark, folder)
    return load_storm_index(
        dataset["feed_payloads"], ProductCatalog.copy_of(dataset)
    ).rows.drop("fetched_at")


PARSE_DST_PAGES_SQL = r"""
    WITH lines AS (
        SELECT payload_id, page_month,
               unnest(string_split(regexp_replace(body, '<[^>]+>', ' ', 'g'), chr(10))) AS line
        FROM feed_payloads WHERE feed = 'dst' AND http_status = 200
    ), days AS (
        SELECT *, regexp_extract_all(line, '-?\d+')::DOUBLE[] AS numbers, unnest(range(24)) AS hour
        FROM lines WHERE regexp_matches(line, '^\s*\d\d?\s+(-?\d+\s+){4}\S')
    )
    SELECT payload_id, (date_trunc('month', page_month)
               + to_hours((24 * (numbers[1] - 1) + hour)::BIGINT))::TIMESTAMPTZ AS ts,
           numbers[hour + 2]::INT AS dst
    FROM days
    WHERE numbers[1] BETWEEN 1 AND day(last_day(page_month)) AND abs(numbers[hour + 2]) < 9000
"""


def recent_dst(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the last 72 hours of the published Dst index as of each poll."""
    return storm_index.get_recent_hourly_dst(Dataset.at(spark, folder)["feed_payloads"])


RECENT_DST_SQL = f"""
    SELECT fetched_at, row_number() OVER (PARTITION BY fetched_at ORDER BY ts, dst) AS position,
           ts, dst
    FROM ({PARSE_DST_PAGES_SQL}) JOIN feed_payloads USING (payload_id)
    WHERE date_diff('month', page_month, fetched_at::DATE) IN (0, 1)
      AND ts >= fetched_at - INTERVAL 72 HOUR
"""
