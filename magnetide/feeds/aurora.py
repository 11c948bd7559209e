"""Parse aurora sightings from GeoJSON responses with inconsistent property names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.feeds import filter_successful_responses
from magnetide.functions.values import (
    STRING_MARKER,
    with_pushdown_barrier,
    mark_strings,
    parse_json,
    parse_number,
    strip,
    unmark_strings,
)

MAX_SIGHTINGS = 9
TEXT_LENGTH = 280
UNKNOWN_LOCATION = "Ubicación desconocida"
# Accepted property names for each output field, in order of precedence.
ALIASES = {
    "text": ("tweet_text", "body", "text"),
    "location": ("location_name", "place", "location"),
    "created_at": ("created_at", "time", "timestamp"),
    "image_url": ("photo_url", "media_url"),
}

_FALSY_JSON_PATTERN = (
    rf"^({STRING_MARKER}|false|\[\s*\]|\{{\s*\}}|-?0(\.0+)?([eE][+-]?\d+)?)\z"
)


def _members(json: Column, *names: str) -> Column:
    """Extract the named fields of a JSON object into a struct of strings.

    Expects JSON processed by `mark_strings`. For duplicate keys, the last value is used.
    """
    marked_fields = ", ".join(f"{STRING_MARKER}{name}: string" for name in names)
    output_fields = ", ".join(f"{name}: string" for name in names)
    parsed = F.from_json(F.when(json.startswith("{"), json), f"struct<{marked_fields}>")
    return parsed.cast(f"struct<{output_fields}>")


def _json_value_to_text(value: Column) -> Column:
    unmarked = F.substr(value, F.lit(len(STRING_MARKER) + 1))
    return F.when(value.startswith(STRING_MARKER), unmarked).otherwise(
        unmark_strings(value)
    )


def _coalesce_aliases(field: str) -> Column:
    """Return the first alias value that is not missing, null, empty, zero or false, as a string."""
    values = (F.col("properties")[alias] for alias in ALIASES[field])
    return _json_value_to_text(
        F.coalesce(
            *(F.when(~value.rlike(_FALSY_JSON_PATTERN), value) for value in values)
        )
    )


def _parse_coordinate(index: int) -> Column:
    return parse_number(strip(_json_value_to_text(F.get("coordinates", index))))


def parse_sightings(
    payloads: DataFrame,
    max_sightings: int = MAX_SIGHTINGS,
    text_length: int = TEXT_LENGTH,
) -> DataFrame:
    """Parse the first `max_sightings` features of each response into rows for display.

    The body may be a feature collection or a JSON array. A non-object value where an object is
    expected is treated as an empty object, so every element still produces a row.
    """
    features_key = f"{STRING_MARKER}features"
    body = F.col("body")
    features = F.coalesce(
        parse_json(body, f"struct<{features_key}: array<string>>")[features_key],
        F.when(body.rlike(r"^\s*\["), parse_json(body, "array<string>")),
    )
    feature = _members(F.col("feature"), "properties", "geometry")
    point = _members(feature["geometry"], "coordinates")["coordinates"]
    parsed_fields = with_pushdown_barrier(
        properties=_members(feature["properties"], *chain(*ALIASES.values())),
        coordinates=F.from_json(F.when(point.startswith("["), point), "array<string>"),
    )
    return (
        filter_successful_responses(payloads, "aurora")
        .withColumn("body", mark_strings(body))
        .select(
            "payload_id",
            F.posexplode(F.slice(features, 1, max_sightings)).alias(
                "position", "feature"
            ),
        )
        .select("payload_id", "position", parsed_fields)
        .select(
            "payload_id",
            "position",
            F.substring(
                F.coalesce(_coalesce_aliases("text"), F.lit("")), 1, text_length
            ).alias("text"),
            F.coalesce(_coalesce_aliases("location"), F.lit(UNKNOWN_LOCATION)).alias(
                "location"
            ),
            _coalesce_aliases("created_at").alias("created_at"),
            _coalesce_aliases("image_url").alias("image_url"),
            _parse_coordinate(1).alias("lat"),
            _parse_coordinate(0).alias("lon"),
        )
    )
