"""Collected pages reach the landed tables and, as a stream, bronze."""

from __future__ import annotations

import json

import pytest

from offerflow import jobs
from offerflow.__main__ import main
from offerflow.plans import collect


def provider(request):
    """Made-up answers of both providers: two occupations with one offer per
    contract type, and one category with a page of two offers."""
    if request["source"] == "ft":
        if "list" in request:
            codes = {"metiers": ["A1", "B2"], "typesContrats": ["CDI", "CDD"]}.get(request["list"], ["01"])
            return 200, {}, json.dumps([{"code": code, "libelle": code} for code in codes])
        offer = {"id": request["rome_code"] + request["contract_code"]}
        return 200, {"Content-Range": "offres 0-0/1"}, json.dumps({"resultats": [offer]})
    if "list" in request:
        return 200, {}, json.dumps({"results": [{"tag": "it", "label": "IT"}]})
    return 200, {}, json.dumps({"results": [{"id": "1"}, {"id": "2"}] if request["page"] == 1 else []})


def test_days_collected_once_or_twice_stream_into_bronze_whole(spark, scratch):
    runs = [("2026-05-01", 1), ("2026-05-02", 2), ("2026-05-02", 3)]
    for day, run in runs:
        assert collect.collect_ft(spark, scratch, provider, day, run, partitions=2).count() == 4
        assert collect.collect_az(spark, scratch, provider, day, run, partitions=2).count() == 2
    assert [r["code"] for r in spark.read.parquet(f"{scratch}/ft_rome_list.parquet").orderBy("list_pos").collect()] == ["A1", "B2"]
    ft = jobs.ft_page_stream_ingest(spark, scratch, f"{scratch}/ft")
    az = jobs.az_page_stream_ingest(spark, scratch, f"{scratch}/az")
    assert {str(r[0]): r[1] for r in ft.groupBy("run_date").count().collect()} == {"2026-05-01": 4, "2026-05-02": 8}
    assert {str(r[0]): r[1] for r in az.groupBy("run_date").count().collect()} == {"2026-05-01": 2, "2026-05-02": 4}


def test_collecting_from_the_command_line_needs_a_transport(scratch):
    with pytest.raises(SystemExit):
        main(["collect_az", scratch])


def test_runs_of_one_minute_share_no_page_id(spark, scratch):
    for _ in range(3):
        collect.collect_az(spark, scratch, provider, "2026-05-01", partitions=2)
    pages = spark.read.parquet(f"{scratch}/az_search_pages.parquet")
    assert pages.count() == pages.select("page_id").distinct().count() == 6
    assert collect.claim_run(spark, scratch, "az_search_pages") == 4
    assert collect.az_collected_offers(pages, "2026-05-01").count() == 2


def test_unfinished_searches_are_recorded(spark, scratch):
    def failing(request):
        if request.get("contract_code") == "CDD" or request.get("page") == 2:
            return 500, {}, None
        if request["source"] == "ft" and request.get("rome_code") == "B2":
            start, end = map(int, request["range"].split("-"))
            return 206, {"Content-Range": f"offres {start}-{end}/9999"}, json.dumps({"resultats": [{"id": f"x{k}"} for k in range(start, end + 1)]})
        return provider(request)

    jobs.ft_collect_day(spark, scratch, failing, "2026-05-01", partitions=2, pause_s=0, page_size=10, cap=30)
    jobs.az_collect_day(spark, scratch, failing, "2026-05-01", partitions=2, pause_s=0)
    found = spark.read.parquet(f"{scratch}/ft_unfinished_searches.parquet").orderBy("rome_code", "contract_code").select("rome_code", "contract_code", "range_start", "status", "outcome")
    assert [tuple(r) for r in found.collect()] == [("A1", "CDD", 0, 500, "failed"), ("B2", "CDD", 0, 500, "failed"), ("B2", "CDI", 20, 206, "capped")]
    found = spark.read.parquet(f"{scratch}/az_unfinished_searches.parquet").select("run", "category_tag", "page", "status", "outcome")
    assert [tuple(r) for r in found.collect()] == [(1, "it", 2, 500, "failed")]
