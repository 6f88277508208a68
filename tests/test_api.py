"""Fetching with retries, backoff and a rate limit, using scripted transports."""

from __future__ import annotations

import time

from nestload.sources import api


class Scripted:
    """A transport that fails a set number of times before answering (made up for the test)."""

    def __init__(self, failures: dict[int, int]):
        self.failures = failures

    def __call__(self, request, attempt):
        if attempt <= self.failures.get(request["request_id"], 0):
            return 503, "busy"
        return 200, f'{{"id": {request["request_id"]}}}'


def test_fetch_one_retries_with_exponential_backoff():
    waits = []
    out = api.fetch_one({"request_id": 1}, Scripted({1: 4}), api.RateLimiter(None), backoff_base=0.5, sleep=waits.append)
    assert out == {"request_id": 1, "attempts": 5, "status": 200, "body": '{"id": 1}'}
    assert waits == [0.5, 1.0, 2.0, 4.0]


def test_fetch_one_gives_up_after_five_attempts():
    waits = []
    out = api.fetch_one({"request_id": 2}, Scripted({2: 99}), api.RateLimiter(None), sleep=waits.append)
    assert (out["attempts"], out["status"], out["body"]) == (5, 503, None)
    assert len(waits) == 4


def test_backoff_is_capped():
    waits = []
    api.fetch_one({"request_id": 3}, Scripted({3: 99}), api.RateLimiter(None), backoff_base=10, backoff_cap=15,
                  sleep=waits.append)
    assert waits == [10, 15, 15, 15]


def test_rate_limiter_spaces_calls():
    limiter = api.RateLimiter(50.0)
    start = time.monotonic()
    for _ in range(6):
        limiter.wait()
    assert time.monotonic() - start >= 5 / 50.0 * 0.9


def test_fetch_on_cluster_is_independent_of_parallelism(spark):
    requests = spark.createDataFrame([(i, "list-sold") for i in range(20)], "request_id bigint, endpoint string")
    transport = Scripted({3: 2, 7: 99})
    one = sorted(tuple(r) for r in api.fetch(requests, transport, parallelism=1, backoff_base=0.0).collect())
    many = sorted(tuple(r) for r in api.fetch(requests, transport, parallelism=5, rate_limit=1000, backoff_base=0.0).collect())
    assert one == many
    by_id = {r[0]: r for r in one}
    assert by_id[3][1:3] == (3, 200) and by_id[7][1:] == (5, 503, None)


def test_replay_transport_serves_recorded_attempts(spark):
    requests = spark.createDataFrame([(1, "e"), (2, "e")], "request_id bigint, endpoint string")
    responses = spark.createDataFrame(
        [(1, 1, 500, "x"), (1, 2, 200, "ok"), (1, 3, 200, "later"), (2, 1, 429, None)],
        "request_id bigint, attempt int, status int, body string",
    )
    with_attempts = api.with_recorded_attempts(requests, responses)
    out = {r.request_id: (r.attempts, r.status, r.body)
           for r in api.fetch(with_attempts, api.ReplayTransport(), parallelism=2, backoff_base=0.0).collect()}
    assert out == {1: (2, 200, "ok"), 2: (5, None, None)}


def test_http_transport_builds_requests(monkeypatch):
    import io
    import urllib.error

    seen = {}

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):
        seen["url"], seen["headers"], seen["timeout"] = req.full_url, dict(req.header_items()), timeout
        if "fail" in req.full_url:
            raise urllib.error.HTTPError(req.full_url, 503, "busy", {}, io.BytesIO(b"try later"))
        return Response('{"properties": []}'.encode("utf-8"))

    monkeypatch.setattr(api.urllib.request, "urlopen", fake_urlopen)
    transport = api.HttpTransport("https://listings-api.test/v2", timeout=5)
    # Header values below are made up for the test.
    request = {"request_id": 1, "endpoint": "list-sold", "offset": 0, "limit": 50, "city": "Ames ",
               "state_code": None, "headers": [{"name": "X-Api-Key", "value": "made-up-key"}]}
    assert transport(request, 1) == (200, '{"properties": []}')
    assert seen["url"] == "https://listings-api.test/v2/list-sold?offset=0&limit=50&city=Ames+"
    assert seen["headers"] == {"X-api-key": "made-up-key"} and seen["timeout"] == 5
    assert transport({**request, "endpoint": "fail"}, 1) == (503, "try later")
    free = api.HttpTransport("https://listings-api.test", params={"q": "größer=100% ", "sort": None}, columns=["offset", "zip"])
    assert free.parameters({"offset": 50.0, "zip": float("nan"), "city": "Ames"}) == {"offset": 50, "q": "größer=100% "}
    free({"endpoint": "any"}, 1)
    assert seen["url"] == "https://listings-api.test/any?q=gr%C3%B6%C3%9Fer%3D100%25+"


def test_responses_are_handed_on_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(api, "CHUNK_CHARS", 20)
    requests = spark.createDataFrame([(i,) for i in range(30)], "request_id bigint")
    found = api.fetch(requests, Scripted({}), parallelism=2, backoff_base=0.0).collect()
    assert sorted((r.request_id, r.body) for r in found) == [(i, f'{{"id": {i}}}') for i in range(30)]
