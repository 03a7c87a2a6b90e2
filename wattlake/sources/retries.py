"""Replay the retry policy against recorded responses to compute fetch outcomes and backoff times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs
from wattlake.sources.http import FIRST_SERVER_ERROR, RATE_LIMITED, RetryPolicy
from wattlake.sources.responses import deduplicate_responses


def replay_fetch(
    responses: DataFrame,
    request_key: Sequence[str],
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Replay each request's responses as successive attempts, producing one row per request.

    Returns `attempts`, `outcome`, `wait_seconds` and the last attempt's response. The policy is evaluated
    without the response bodies; only each request's final body is joined back in.
    """
    window = (
        f"OVER (PARTITION BY {', '.join(request_key)} ORDER BY fetched_at, response_id)"
    )
    is_terminal = f"status != {RATE_LIMITED} AND status < {FIRST_SERVER_ERROR}"
    base_delay = f"IF(try.status = {RATE_LIMITED}, {policy.rate_limit_wait_seconds}, {policy.error_wait_seconds})"
    backoff = f"aggregate(slice(tries, 1, attempts - 1), 0, (sum, try) -> sum + shiftleft({base_delay}, try.attempt - 1))"
    outcomes = (
        responses.select(*request_key, "fetched_at", "response_id", "status")
        .distinct()
        .selectExpr("*", f"row_number() {window} AS attempt")
        .where(f"attempt <= {policy.attempts}")
        .groupBy(*request_key)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(attempt, response_id, status))) AS tries",
                f"coalesce(min(attempt) FILTER (WHERE {is_terminal}), max(attempt)) AS attempts",
            )
        )
        .selectExpr(
            "attempts",
            "element_at(tries, attempts).response_id AS response_id",
            f"{backoff} AS wait_seconds",
        )
    )
    return outcomes.join(deduplicate_responses(responses), "response_id").selectExpr(
        *(*request_key, "attempts", "response_id", "status"),
        "IF(status = 200, 'ok', 'failed') AS outcome",
        *("wait_seconds", "fetched_at", "body"),
    )
