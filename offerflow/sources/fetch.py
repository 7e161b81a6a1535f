"""Collecting search pages from the providers' HTTP APIs as a Spark job.

A DataFrame of requests is spread over a bounded number of tasks (the
providers' quotas are global, so parallelism is a parameter, not the
cluster size) and each task pages through its searches with
``mapInPandas``, calling a caller-supplied ``transport``. The landed rows
keep the raw body and status, so parsing, retries and repeats are handled
later by Spark from the landed table, and a re-run task never loses data.

``transport(request: dict) -> (status: int, headers: dict, body: str | None)``
is the only I/O; it holds the credentials. Tests pass a fake one.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from itertools import count
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow import schemas

Transport = Callable[[dict], tuple[int, dict, "str | None"]]

FT_PAGE_COLUMNS = ("page_id long, run_date date, rome_code string, contract_code string, "
                   "range_start int, range_end int, attempt int, status int, content_range string, "
                   "fetched_at timestamp, body string")

AZ_PAGE_COLUMNS = ("page_id long, run_date date, category_tag string, page int, attempt int, "
                   "status int, fetched_at timestamp, body string")


#: Page ids set aside for one run.
PAGES_PER_RUN = 2**36


def request_grid(rome_list: DataFrame, contract_list: DataFrame) -> DataFrame:
    """Every distinct occupation code paired with every distinct contract
    code (nulls left out). Splitting searches by contract type keeps each
    one below the provider's result cap."""
    rome = rome_list.select(F.col("code").alias("rome_code")).where("rome_code is not null").distinct()
    contracts = contract_list.select(F.col("code").alias("contract_code")).where("contract_code is not null").distinct()
    return rome.crossJoin(contracts)


def new_page_ids(run_number: int | None) -> F.Column:
    """Page ids that no other run gives: the run's number, then the row's
    place in the run. Without a number (0) they differ within one run only."""
    place = F.monotonically_increasing_id()
    return (F.lit(run_number or 0).cast("long") * PAGES_PER_RUN + F.shiftright(place, 33) * 2**24 + place.bitwiseAND(F.lit(2**33 - 1))).alias("page_id")


def _retrying(transport: Transport, request: dict, max_tries: int, pause_s: float,
              readable: Callable[[str | None], bool] = lambda body: True):
    """Calls ``transport`` until a non-retryable status with a readable body,
    or ``max_tries``; yields every attempt as (attempt, status, headers, body)."""
    for attempt in range(1, max_tries + 1):
        try:
            status, headers, body = transport(request)
        except Exception as exc:  # network failure counts as a failed attempt
            status, headers, body = 599, {}, repr(exc)
        yield attempt, status, headers, body
        if status not in (429, 500, 502, 503, 504, 599) and (status != 200 or readable(body)):
            return
        if pause_s:
            time.sleep(pause_s * attempt)


def ft_fetch_pages(requests: DataFrame, transport: Transport, run_date: dt.date,
                   partitions: int = 8, max_tries: int = 3, pause_s: float = 0.05,
                   page_size: int = schemas.FT_PAGE_SIZE, cap: int = schemas.FT_RESULT_CAP,
                   request_pause_s: float = 0.0, run_number: int | None = None) -> DataFrame:
    """Land FT search pages for a grid of (rome_code, contract_code).

    Each search asks ranges of ``page_size`` (0-149, 150-299, ...). It stops
    on 204 (no result), on 200 (last page), on a page shorter than
    ``page_size``, when the next range would pass the provider's cap, or
    when a page keeps failing after retries. 429 and 5xx are retried; every
    attempt is landed as a row. ``partitions`` bounds the number of
    concurrent callers and ``request_pause_s`` spaces each caller's
    requests, which together cap the request rate."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rome, contract in zip(pdf["rome_code"], pdf["contract_code"]):
                out = []
                start = 0
                while start < cap:
                    end = min(start + page_size, cap) - 1
                    req = {"source": "ft", "rome_code": rome, "contract_code": contract,
                           "range": f"{start}-{end}"}
                    last = None
                    for attempt, status, headers, body in _retrying(transport, req, max_tries, pause_s):
                        out.append({"rome_code": rome, "contract_code": contract, "range_start": start,
                                    "range_end": end, "attempt": attempt, "status": status,
                                    "content_range": headers.get("Content-Range"),
                                    "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                                    "body": body})
                        last = (status, headers)
                    status, headers = last
                    if request_pause_s:
                        time.sleep(request_pause_s)
                    if status != 206:
                        break
                    total = _content_total(headers.get("Content-Range"))
                    got = _content_count(headers.get("Content-Range"))
                    start += page_size
                    if (total is not None and start >= total) or (got is not None and got < page_size):
                        break
                yield _ft_frame(out, run_date)

    req = requests.select("rome_code", "contract_code").repartition(partitions)
    landed = req.mapInPandas(fetch, FT_PAGE_COLUMNS.replace("page_id long, run_date date, ", "run_date date, "))
    return landed.select(new_page_ids(run_number), "*")


def _content_count(content_range: str | None) -> int | None:
    """Number of results a page holds, from ``offres a-b/total``."""
    try:
        a, b = content_range.split(" ", 1)[1].split("/", 1)[0].split("-")
        return int(b) - int(a) + 1
    except (AttributeError, IndexError, ValueError):
        return None


def _content_total(content_range: str | None) -> int | None:
    if not content_range or "/" not in content_range:
        return None
    try:
        return int(content_range.rsplit("/", 1)[1])
    except ValueError:
        return None


def _ft_frame(rows: list[dict], run_date: dt.date) -> pd.DataFrame:
    cols = ["run_date", "rome_code", "contract_code", "range_start", "range_end", "attempt", "status",
            "content_range", "fetched_at", "body"]
    df = pd.DataFrame(rows, columns=cols[1:])
    df.insert(0, "run_date", run_date)
    return df[cols]


def _az_results(body: str | None) -> list | None:
    """The offers of a page, or None if it cannot be read."""
    try:
        return json.loads(body).get("results") or []
    except (TypeError, ValueError, AttributeError):
        return None


def az_fetch_pages(categories: DataFrame, transport: Transport, run_date: dt.date,
                   partitions: int = 8, max_tries: int = 11, pause_s: float = 0.05,
                   run_number: int | None = None) -> DataFrame:
    """Land AZ search pages for each category tag: pages 1.. of 50 offers,
    each retried up to ``max_tries`` times while it fails or cannot be read.
    A category stops at an empty page or when a page keeps failing; other
    categories are unaffected. Every attempt is landed as a row."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for tag in pdf["tag"]:
                for page in count(1):
                    req = {"source": "az", "category": tag, "page": page}
                    tries = [(tag, page, attempt, status, pd.Timestamp.now(tz="UTC").tz_localize(None), body)
                             for attempt, status, _h, body in _retrying(
                                 transport, req, max_tries, pause_s, lambda body: _az_results(body) is not None)]
                    df = pd.DataFrame(tries, columns=["category_tag", "page", "attempt", "status", "fetched_at", "body"])
                    df.insert(0, "run_date", run_date)
                    yield df
                    if tries[-1][3] != 200 or not _az_results(tries[-1][5]):
                        break

    req = categories.select("tag").where("tag is not null").distinct().repartition(partitions)
    landed = req.mapInPandas(fetch, AZ_PAGE_COLUMNS.replace("page_id long, ", ""))
    return landed.select(new_page_ids(run_number), "*")


def fetch_code_list(spark, transport: Transport, list_name: str) -> DataFrame:
    """One unpaged FT code list (``metiers``, ``nafs``, ``communes`` or
    ``typesContrats``) as rows with their position in the list. The call
    runs in a task; only the parsed rows come out of it."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name in pdf["list_name"]:
                status, _h, body = transport({"source": "ft", "list": name})
                if status != 200:
                    raise RuntimeError(f"code list {name}: status {status}")
                yield pd.DataFrame({"body": [body]})

    names = spark.createDataFrame([(list_name,)], "list_name string")
    raw = names.mapInPandas(fetch, "body string")
    item = "struct<code:string, libelle:string, codePostal:string, codeDepartement:string>"
    parsed = raw.select(F.posexplode(F.from_json("body", f"array<{item}>")).alias("list_pos", "r"))
    return parsed.select(F.col("list_pos").cast("int"), "r.code", "r.libelle",
                         F.col("r.codePostal").alias("code_postal"),
                         F.col("r.codeDepartement").alias("code_departement"))


def fetch_categories(spark, transport: Transport) -> DataFrame:
    """The AZ category list (``tag``, ``label``), fetched in a task."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _ in pdf["x"]:
                status, _h, body = transport({"source": "az", "list": "categories"})
                if status != 200:
                    raise RuntimeError(f"category list: status {status}")
                yield pd.DataFrame({"body": [body]})

    raw = spark.createDataFrame([(1,)], "x int").mapInPandas(fetch, "body string")
    parsed = raw.select(F.explode(F.from_json("body", "struct<results: array<struct<tag:string, label:string>>>")
                                  .getField("results")).alias("c"))
    return parsed.select("c.tag", "c.label")
