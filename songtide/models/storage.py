"""Save and load model parameters as JSON. A saved model is never overwritten."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def save_parameters(spark: SparkSession, path: str, parameters: dict[str, Any]) -> None:
    """Write the parameters to a new directory as a single JSON document."""
    spark.range(1, numPartitions=1).select(lit(json.dumps(parameters))).write.text(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the parameters from a directory."""
    return json.loads(spark.read.text(path).first().value)
