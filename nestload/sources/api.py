"""Fetching API pages on the cluster with retries, backoff and a rate limit.

The planned requests are a DataFrame; ``fetch`` spreads them over a fixed
number of tasks and each task calls the transport for its requests, retrying
failed attempts with exponential backoff.  The transport is a parameter: an
HTTP client in production, or a replay of recorded responses.  Fetching has
side effects and a retried task fetches again, so land the result (see
``raw_zone``) before using it twice.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestload.sources.responses import MAX_ATTEMPTS

CHUNK_CHARS = 1 << 22  # a task hands its responses on when their bodies reach this length
FETCH_SCHEMA = "request_id bigint, attempts int, status int, body string"

Transport = Callable[[Mapping[str, Any], int], tuple]


class ReplayTransport:
    """Serves attempt n of a request from the recorded attempts carried on its row.

    The request row holds ``recorded``: an array of (attempt, status, body).
    A missing attempt behaves like a request that got no answer (status None).
    """

    column = "recorded"

    def __call__(self, request: Mapping[str, Any], attempt: int) -> tuple:
        for rec in request.get(self.column) if request.get(self.column) is not None else []:
            if rec["attempt"] == attempt:
                return rec["status"], rec["body"]
        return None, None


class HttpTransport:
    """GET ``<base_url><endpoint>?<parameters>`` with the request's headers.

    Parameters are the request's ``columns`` and then ``params``, the same for all
    requests.  Names and values are sent as they are, whole numbers in plain digits;
    a null value is not sent.
    """

    def __init__(self, base_url: str, timeout: float = 30.0, params: Mapping[str, Any] | None = None,
                 columns: Sequence[str] = ("offset", "limit", "city", "state_code")):
        self.base_url = base_url.rstrip("/") + "/"
        self.timeout = timeout
        self.params = dict(params or {})
        self.columns = tuple(columns)

    def parameters(self, request: Mapping[str, Any]) -> dict[str, Any]:
        found = {k: request.get(k) for k in self.columns} | self.params
        # pandas holds whole numbers next to nulls as floats.
        whole = {k: int(v) if isinstance(v, float) and v.is_integer() else v for k, v in found.items()}
        return {k: v for k, v in whole.items() if not pd.isna(v)}

    def __call__(self, request: Mapping[str, Any], attempt: int) -> tuple:
        url = self.base_url + str(request["endpoint"]) + "?" + urllib.parse.urlencode(self.parameters(request))
        headers = {h["name"]: h["value"] for h in (request.get("headers") if request.get("headers") is not None else [])}
        req = urllib.request.Request(url, headers=headers, method="GET")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):  # no answer, or one that broke off
            return None, None


class RateLimiter:
    """Spaces calls at least ``1 / rate`` seconds apart (rate in calls per second; None for no limit)."""

    def __init__(self, rate: float | None):
        self.interval = 1.0 / rate if rate else 0.0
        self.next_at = 0.0

    def wait(self) -> None:
        if self.interval <= 0:
            return
        now = time.monotonic()
        if now < self.next_at:
            time.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def fetch_one(
    request: Mapping[str, Any],
    transport: Transport,
    limiter: RateLimiter,
    max_attempts: int = MAX_ATTEMPTS,
    backoff_base: float = 1.0,
    backoff_cap: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
) -> dict:
    """Try one request up to ``max_attempts`` times; stop at the first 200.

    Waits ``backoff_base * 2**(n-1)`` seconds (capped) after failed attempt n.
    Returns request_id, attempts made, the last status and the 200 body (or None).
    """
    status, body = None, None
    attempt = 0
    for attempt in range(1, max_attempts + 1):
        limiter.wait()
        status, body = transport(request, attempt)
        if status == 200:
            break
        if attempt < max_attempts:
            sleep(min(backoff_base * (2 ** (attempt - 1)), backoff_cap))
    ok = status == 200
    return {
        "request_id": request["request_id"],
        "attempts": attempt,
        "status": status,
        "body": body if ok else None,
    }


def _as_frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["request_id", "attempts", "status", "body"]).astype(
        {"request_id": "int64", "attempts": "int32", "status": "Int32"}
    )


def fetch(
    requests: DataFrame,
    transport: Transport,
    parallelism: int,
    rate_limit: float | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    backoff_base: float = 1.0,
    backoff_cap: float = 60.0,
) -> DataFrame:
    """Run every planned request on the cluster; one output row per request.

    Requests are hash-spread over ``parallelism`` tasks (the concurrency the API
    allows); ``rate_limit`` is the total calls per second, shared evenly by the
    tasks.  Output: request_id, attempts, status, body (null unless a 200 came).
    The result does not depend on how requests are spread over tasks.
    """
    per_task_rate = rate_limit / parallelism if rate_limit else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limiter = RateLimiter(per_task_rate)
        for pdf in batches:
            rows, held = [], 0
            for req in pdf.to_dict("records"):
                rows.append(fetch_one(req, transport, limiter, max_attempts, backoff_base, backoff_cap))
                held += len(rows[-1]["body"] or "")
                if held >= CHUNK_CHARS:
                    yield _as_frame(rows)
                    rows, held = [], 0
            yield _as_frame(rows)

    return requests.repartition(parallelism, "request_id").mapInPandas(run, FETCH_SCHEMA)


def with_recorded_attempts(requests: DataFrame, responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Attach each request's recorded attempts 1..max_attempts, for ``ReplayTransport``.

    At most ``max_attempts`` small structs per request are gathered, so the
    array is bounded.
    """
    recorded = (
        responses.where(F.col("attempt").between(1, max_attempts))
        .groupBy("request_id")
        .agg(F.collect_list(F.struct("attempt", "status", "body")).alias(ReplayTransport.column))
    )
    return requests.join(recorded, "request_id", "left")

