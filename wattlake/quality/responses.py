"""Validation of landed responses and feed reliability metrics."""

from functools import reduce

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs
from wattlake.functions.time import utc_day
from wattlake.session import estimate_num_partitions
from wattlake.sources.responses import (
    RecordedSource,
    deduplicate_responses,
    parse_bodies,
)
from wattlake.sources.weather import parse_weather

# Each task sorts its response bodies twice, to deduplicate and to write. This many take tens of megabytes.
RESPONSES_PER_TASK = 10_000


def validate_responses(source: RecordedSource) -> DataFrame:
    """Return the deduplicated responses of all three feeds, with request, body and a `reason` if invalid."""

    def read_deduplicated(feed: str) -> DataFrame:
        log = source.log(feed)
        return deduplicate_responses(
            log.repartition(
                estimate_num_partitions(log, RESPONSES_PER_TASK), "response_id"
            )
        )

    # Any JSON object is a valid market payload, so the arrays are left undecoded.
    feeds = {
        "index": parse_bodies(read_deduplicated("index"), "timestamps: VARIANT").drop(
            "payload"
        ),
        "chunk": parse_bodies(read_deduplicated("chunk"), "series: VARIANT").drop(
            "payload"
        ),
        "weather": parse_weather(read_deduplicated("weather")).drop(
            "times", "variables"
        ),
    }
    return _union_feeds(feeds).withColumnRenamed("problem", "reason")


def quarantine(source: RecordedSource, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the validated responses under `root` and return the accepted and quarantined DataFrames.

    Both are partitions of a single write, so every response lands in exactly one of them.
    """
    validated = validate_responses(source).selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'quarantined') AS outcome"
    )
    validated.write.partitionBy("outcome", "feed").parquet(root)
    stored = validated.sparkSession.read.schema(validated.schema).parquet(root)
    accepted = stored.where("outcome = 'accepted'").drop("outcome", "reason")
    return accepted, stored.where("outcome = 'quarantined'").drop("outcome")


def compute_daily_reliability(source: RecordedSource) -> DataFrame:
    """Count successful, rate-limited and otherwise failed fetch attempts per feed and day."""
    feeds = {feed: source.log(feed) for feed in ("index", "chunk", "weather")}
    return (
        _union_feeds(feeds)
        .selectExpr("feed", "response_id", f"{utc_day('fetched_at')} AS day", "status")
        .distinct()
        .groupBy("feed", "day")
        .agg(
            *exprs(
                "count(*) AS responses",
                "count_if(status = 200) AS ok",
                "count_if(status = 429) AS rate_limited",
                "count_if(status >= 500) AS server_errors",
                "count_if(status IS NULL) AS no_connection",
                "count_if(status NOT IN (200, 429) AND status < 500) AS other_errors",
                "count_if(status = 200) / count(*) AS success_rate",
            )
        )
    )


def _union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        responses.selectExpr(f"'{feed}' AS feed", "*")
        for feed, responses in feeds.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
