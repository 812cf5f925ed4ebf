"""Parse the catalog service's logged responses, which may be errors, truncated or not JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    posexplode,
    try_variant_get,
    when,
)

from songtide.catalog.dimension import build_flat_track_exprs
from songtide.functions.payloads import (
    json_elements,
    json_integer,
    json_text,
    with_json_object,
)
from songtide.operators.projection import with_columns_no_pushdown
from songtide.schemas import AUDIO_FEATURES, CATALOG_TRACKS, to_ddl

_ID_NAME_SHAPE = dict.fromkeys(["id", "name"])
_SEARCH_SHAPE = {"tracks": {"items": [{"id": None}]}, "error": {"status": None}}
_TRACKS_SHAPE = {
    "tracks": [
        {
            **dict.fromkeys(CATALOG_TRACKS),
            "album": _ID_NAME_SHAPE,
            "artists": [_ID_NAME_SHAPE],
        }
    ]
}
_FEATURES_SHAPE = {"audio_features": [dict.fromkeys(AUDIO_FEATURES)]}


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """Add ``track_id``, ``error_status`` and ``outcome`` columns to each search response.

    The outcome distinguishes a true miss (``no_hit``) from retryable failures (``error`` and
    ``malformed``).
    """
    fields = {
        "track_id": json_text("response", "$.tracks.items[0].id"),
        "error_status": json_integer("response", "$.error.status").try_cast("int"),
    }
    outcome = (
        when(col("response").isNull(), "malformed")
        .when(col("track_id").isNotNull(), "found")
        .when(col("error_status").isNotNull(), "error")
        .otherwise("no_hit")
    )
    parsed = with_json_object(
        responses, "response", col("response_json"), _SEARCH_SHAPE
    )
    return parsed.withColumns(fields).select(
        *responses.columns, *fields, outcome.alias("outcome")
    )


def flatten_details(responses: DataFrame) -> DataFrame:
    """Flatten detail responses to one row per returned track.

    A batch's track and audio feature responses list tracks in the same order.
    """
    batch_cols = ["batch_id", "requested_at"]
    parsed = with_json_object(responses, "tracks", col("tracks_json"), _TRACKS_SHAPE)
    parsed = with_json_object(parsed, "features", col("features_json"), _FEATURES_SHAPE)
    features = coalesce(json_elements("features", "$.audio_features"), array())
    pairs = arrays_zip(
        json_elements("tracks", "$.tracks").alias("track"), features.alias("sound")
    )
    items = parsed.select(*batch_cols, posexplode(pairs).alias("index", "item"))
    typed = with_columns_no_pushdown(
        items.filter("item.track IS NOT NULL AND NOT is_variant_null(item.track)"),
        track=try_variant_get("item.track", "$", f"struct<{to_ddl(CATALOG_TRACKS)}>"),
        sound=try_variant_get("item.sound", "$", f"struct<{to_ddl(AUDIO_FEATURES)}>"),
    )
    return typed.selectExpr(
        *batch_cols, "index + 1 AS item_no", *build_flat_track_exprs("track", "sound")
    )
