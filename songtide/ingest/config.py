"""Run configurations: which communities to poll, for how many posts and for which playlist.

A configuration is a JSON object such as
``{"post_count": 100, "playlists": [{"sub": "...", "playlist": "...", "uri": "..."}]}``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, posexplode, struct, when

from songtide.functions import payloads
from songtide.operators.ranking import first_per_group
from songtide.schemas import POST_TASK, RUN_CONFIGS
from songtide.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

POST_TASK_OUTBOX = TableSpec(
    "post_task_outbox",
    {
        "config_id": "bigint",
        "entry_no": "int",
        "dt": "date",
        **POST_TASK,
        "payload": "string",
    },
    partition="dt",
)
REJECTED_CONFIGS = TableSpec(
    "rejected_configs", {**RUN_CONFIGS, "reason": "string"}, partition="dt"
)


def read_config_file(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read a configuration file as a single ``run_configs`` row for the given run date."""
    return spark.read.text(path, wholetext=True).select(
        lit(day.toordinal()).cast("bigint").alias("config_id"),
        lit(day).alias("dt"),
        col("value").alias("config_json"),
    )


def build_post_tasks(configs: DataFrame) -> DataFrame:
    """Build one post task, with its encoded payload, for each entry that specifies a community.

    Top-level settings apply to every entry and override entry-level ones. Each value is cast to
    its type in ``POST_TASK``; a type mismatch yields null without affecting other fields.
    """

    def extract_settings(source: str) -> list[Column]:
        return [payloads.json_value(source, f"$.{key}").alias(key) for key in POST_TASK]

    documents = _parse_configs(configs).select(
        "config_id",
        "dt",
        struct(*extract_settings("document")).alias("shared"),
        payloads.json_elements("document", "$.playlists").alias("entries"),
    )
    fields = [
        payloads.cast_json_value(
            coalesce(f"shared.{key}", entry_value), data_type
        ).alias(key)
        for (key, data_type), entry_value in zip(
            POST_TASK.items(), extract_settings("entry")
        )
    ]
    return (
        documents.select("*", posexplode("entries").alias("index", "entry"))
        .select("config_id", (col("index") + 1).alias("entry_no"), "dt", *fields)
        .filter("sub != ''")
        .withColumn("payload", payloads.encode_payload(*POST_TASK))
    )


def get_effective_tasks(configs: DataFrame, day: date, key: str) -> DataFrame:
    """Return the day's latest valid task per ``key``, which is either ``sub`` or ``uri``."""
    valid_tasks = (
        build_post_tasks(configs.filter(col("dt") == day))
        .filter("post_count >= 0")
        .dropna(subset=key)
    )
    return first_per_group(valid_tasks, [key], [desc("config_id"), desc("entry_no")])


def find_malformed_configs(configs: DataFrame) -> DataFrame:
    """Return configurations that yield no tasks because their JSON is missing or not an object."""
    reason = when(col("config_json").isNull(), "missing").otherwise("malformed")
    return (
        _parse_configs(configs)
        .filter("document IS NULL")
        .select(*RUN_CONFIGS, reason.alias("reason"))
    )


def queue_post_tasks(configs: DataFrame, warehouse: Warehouse) -> None:
    """Idempotently add the configured tasks to the outbox and record rejected configurations."""
    rejected = warehouse.table(REJECTED_CONFIGS)
    if rejected_count := rejected.insert_new(
        find_malformed_configs(configs), ["config_id"]
    ).rows:
        log.warning(
            "%d configurations cannot be read, see %s", rejected_count, rejected.path
        )
    warehouse.table(POST_TASK_OUTBOX).insert_new(
        build_post_tasks(configs), ["config_id", "entry_no"]
    )


def _parse_configs(configs: DataFrame) -> DataFrame:
    shape = {**dict.fromkeys(POST_TASK), "playlists": [dict.fromkeys(POST_TASK)]}
    return payloads.with_json_object(configs, "document", col("config_json"), shape)
