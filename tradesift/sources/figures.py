"""Log, store and read run metrics, such as counters and test errors."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tradesift.sources.folders import join_path, read_json, write_json
from tradesift.sources.versions import resolve_current_path

log = logging.getLogger(__name__)

_METRICS_FILE = "_figures.json"


def log_metrics(metrics: Mapping[str, object]) -> None:
    """Log the metrics on one line."""
    log.info(" ".join(f"{name}={value}" for name, value in metrics.items()))


def report_figures(
    spark: SparkSession, folder: str, metrics: Mapping[str, object]
) -> None:
    """Log the metrics and save them as JSON in the output folder they describe."""
    log_metrics(metrics)
    write_json(spark, join_path(folder, _METRICS_FILE), dict(metrics))


def read_metrics(spark: SparkSession, output: str) -> dict:
    """Read the metrics that the latest run saved with its output."""
    return read_json(
        spark, join_path(resolve_current_path(spark, output), _METRICS_FILE)
    )
