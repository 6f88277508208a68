"""API attempt bookkeeping: which response of a request is accepted, and how many attempts it took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 5


def _ok(responses: DataFrame, max_attempts: int) -> DataFrame:
    return responses.where((F.col("status") == 200) & F.col("attempt").between(1, max_attempts))


def accepted_attempts(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The winning (request_id, attempt, response_id) of every request that succeeded.

    Only narrow columns are read (the scan skips bodies); partial aggregation
    keeps one row per request per map partition.
    """
    best = F.min(F.struct("attempt", "response_id")).alias("w")
    return (
        _ok(responses, max_attempts)
        .groupBy("request_id")
        .agg(best)
        .select("request_id", F.col("w.attempt").alias("attempt"), F.col("w.response_id").alias("response_id"))
    )


def _with_bodies(responses: DataFrame, winners: DataFrame, max_attempts: int) -> DataFrame:
    """Attach the body of each winning attempt.

    A shuffled hash join with the winners (one small row per request) as the
    build side: bodies cross the network once and are never sorted.
    """
    bodies = _ok(responses, max_attempts).select("request_id", "attempt", "response_id", "body")
    return bodies.join(winners.hint("shuffle_hash"), ["request_id", "attempt", "response_id"])


def accepted_responses(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per request that succeeded: its lowest attempt in 1..max_attempts with status 200.

    Columns: request_id, attempt, body.
    """
    winners = accepted_attempts(responses, max_attempts)
    return _with_bodies(responses, winners, max_attempts).select("request_id", "attempt", "body")


def attempt_outcomes(requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Replay of the attempt loop for every request, from the recorded attempts.

    Attempt n returns the recorded row n; the loop stops at the first 200 or
    after ``max_attempts``.  Only request_id, attempt and status are read, so
    bodies never leave the scan.  One row per request:
    request_id, endpoint, batch_date, attempts, status, succeeded, late_success.
    """
    per_request = responses.groupBy("request_id").agg(
        F.min(F.when((F.col("status") == 200) & F.col("attempt").between(1, max_attempts), F.col("attempt")))
        .alias("ok_attempt"),
        F.min(F.when((F.col("status") == 200) & (F.col("attempt") > max_attempts), F.col("attempt")))
        .alias("late_attempt"),
        F.max(F.when(F.col("attempt") == max_attempts, F.col("status"))).alias("last_status"),
    )
    joined = requests.select("request_id", "endpoint", "batch_date").join(per_request, "request_id", "left")
    succeeded = F.col("ok_attempt").isNotNull()
    return joined.select(
        "request_id",
        "endpoint",
        "batch_date",
        F.when(succeeded, F.col("ok_attempt")).otherwise(F.lit(max_attempts)).cast("int").alias("attempts"),
        F.when(succeeded, F.lit(200)).otherwise(F.col("last_status")).cast("int").alias("status"),
        succeeded.alias("succeeded"),
        (~succeeded & F.col("late_attempt").isNotNull()).alias("late_success"),
    )


def accepted_with_batch(requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Accepted bodies with their request's endpoint and batch date.

    Columns: request_id, endpoint, batch_date, body.  The request metadata is
    joined to the narrow winners first, so the bodies take part in one join only.
    """
    winners = accepted_attempts(responses, max_attempts).join(
        requests.select("request_id", "endpoint", "batch_date"), "request_id"
    )
    return _with_bodies(responses, winners, max_attempts).select("request_id", "endpoint", "batch_date", "body")
