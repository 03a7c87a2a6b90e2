"""Model registry: saved model versions and the training run log.

<root>/<model>/archive/<version>/   all saved versions
<root>/<model>/latest               name of the active version
<root>/model_runs/                  one row per training run and area
"""

import json
import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wattlake import schemas
from wattlake.clock import as_utc
from wattlake.functions.json import finite_or_null, json_number, with_payload
from wattlake.functions.sql import exprs, literal_frame
from wattlake.sources import files
from wattlake.sources.reports import ReportStore

_CAPACITY_SCHEMA = "area_id BIGINT, capacity DOUBLE"
_COMPLETE = "_COMPLETE"


class ModelNotAvailable(LookupError):
    """Raised when a forecast is requested from a model that has never been trained."""


def _format_timestamp(trained_at: datetime) -> str:
    return f"{as_utc(trained_at):%Y%m%dT%H%M%S}"


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return total and failed run counts and the latest successful run with its metrics, per area and model."""
    succeeded = "status = 'succeeded'"
    latest_run = f"max(struct(trained_at, model_run_id, artifact_path, metrics)) FILTER (WHERE {succeeded}) AS newest"
    run_summary = (
        runs.distinct()
        .groupBy("area_id", "model")
        .agg(
            *exprs(
                "count(*) AS runs",
                f"count_if(NOT {succeeded}) AS failed_runs",
                latest_run,
            )
        )
    )
    return with_payload(
        run_summary, "newest.metrics", "mae: VARIANT, rmse: VARIANT"
    ).selectExpr(
        *("area_id", "model", "runs", "failed_runs"),
        *("newest.model_run_id", "newest.trained_at", "newest.artifact_path"),
        *(
            f"{finite_or_null(json_number(f'payload.{name}'))} AS {name}"
            for name in ("mae", "rmse")
        ),
    )
