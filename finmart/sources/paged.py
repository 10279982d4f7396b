"""Fetch API pages on the executors and land them as page rows.

``read_paged_source`` spreads the request table over at most ``concurrency``
tasks; each task asks its transport for every request's pages from 1 until a
page is empty or short (``page_size`` items is full). Transport errors, 429
and 5xx are retried ``max_attempts`` times in all with exponential backoff;
any other 4xx fails at once. A request that fails lands one row with
``error`` set and no body, after the pages it already got.

The transport is injected: ``transport_factory()`` runs once per task and
returns a callable ``(request, page) -> Response`` (raising
``TransportError`` for network failures). Tokens and sessions live in the
transport, never in the DataFrame. Task retries repeat requests, so land the
output (write it) before using it twice.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.schemas import PAGINAS

# A task hands its rows on once their bodies have this many characters.
BATCH_CHARS = 1 << 24
ENVELOPE_KEYS = ("itens", "items", "data", "result", "content")


class TransportError(Exception):
    """A request that got no HTTP response (connection, timeout, ...)."""


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None


class _Object(list):
    """A JSON object as its (key, value) pairs in written order."""


def _is_array(value) -> bool:
    return isinstance(value, list) and not isinstance(value, _Object)


def count_items(body: str | None) -> int | None:
    """Items in a page body under the envelope rules; None when the body is
    not JSON or holds no list."""
    if body is None:
        return None
    try:
        doc = json.loads(body, object_pairs_hook=_Object)
    except ValueError:
        return None
    if _is_array(doc):
        return len(doc)
    if isinstance(doc, _Object):
        members = dict(doc)
        for key in ENVELOPE_KEYS:
            if _is_array(members.get(key)):
                return len(members[key])
        for _, value in doc:
            if _is_array(value):
                return len(value)
    return None


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 3
    backoff_min: float = 1.0
    backoff_max: float = 10.0

    def delay(self, attempt: int) -> float:
        return min(self.backoff_max, self.backoff_min * (2 ** attempt))


def _retryable(status: int) -> bool:
    return status == 429 or status >= 500


def fetch_request(transport: Callable, request: dict, page_size: int, policy: RetryPolicy,
                  sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """Landed rows (page or error) for one request."""
    page = 1
    while True:
        params = dict(request["parametros"] or {})
        params.update({"pagina": page, "tamanho_pagina": page_size})
        error, response = None, None
        for attempt in range(policy.max_attempts):
            try:
                response = transport(request, page)
            except TransportError as exc:
                error = f"falha de transporte: {exc}"
                response = None
            if response is not None:
                if 200 <= response.status < 300:
                    error = None
                    break
                error = f"HTTP {response.status}: {response.body or ''}"
                if not _retryable(response.status):
                    break
            if attempt + 1 < policy.max_attempts:
                sleep(policy.delay(attempt))
        row = {"empresa_id": request["empresa_id"], "endpoint": request["endpoint"],
               "request_no": request["request_no"], "page": page,
               "parametros": json.dumps(params, ensure_ascii=False),
               "recebido_em": dt.datetime.now(dt.timezone.utc)}
        if error is not None:
            yield {**row, "body": None, "error": error}
            return
        yield {**row, "body": response.body, "error": None}
        n = count_items(response.body)
        if n is None or n < page_size:
            return
        page += 1


def read_paged_source(requests: DataFrame, transport_factory: Callable[[], Callable],
                      batch_id: int, page_size: int = 100,
                      policy: RetryPolicy = RetryPolicy(), concurrency: int | None = None,
                      sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Landed page rows (the ``paginas`` schema) for every request row
    (empresa_id, request_no, endpoint, parametros map). The transport also
    gets any further columns of a request."""
    spark = requests.sparkSession
    tasks = concurrency or spark.sparkContext.defaultParallelism
    spread = requests.repartition(tasks, "empresa_id", "request_no")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        columns = [f.name for f in PAGINAS.fields]
        rows, size = [], 0
        for batch in batches:
            for request in batch.to_dict("records"):
                for row in fetch_request(transport, request, page_size, policy, sleep):
                    rows.append({**row, "batch_id": batch_id})
                    size += len(row["body"] or "")
                    if size >= BATCH_CHARS:
                        yield pd.DataFrame(rows)[columns]
                        rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows)[columns]

    landed = spread.mapInPandas(fetch, PAGINAS)
    return landed.withColumn("batch_id", F.col("batch_id").cast("bigint"))
