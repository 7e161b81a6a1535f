"""Plan properties and laws that hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from offerflow import jobs

PLAN_JOBS = ["ft_bronze_clean", "ft_offer_publish", "top_sectors", "top_cities", "az_offer_clean",
             "az_offer_publish", "offers_per_sector", "ft_quality_report", "ft_offer_versions"]


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    plan = _executed_plan(getattr(jobs, name)(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan, (name, op)


@pytest.mark.parametrize("name", ["ft_quality_report", "az_quality_report", "unknown_code_report", "approx_top_communes",
                                  "company_name_resolution"])
def test_counts_shuffle_no_descriptions(spark, sf001, name):
    query = getattr(jobs, name)(spark, sf001)._jdf.queryExecution()
    plan = query.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffles = [part for part in plan.split("\n\n") if "Exchange" in part.lstrip().split("\n")[0] and "Input [" in part]
    assert shuffles and not [part for part in shuffles if "description" in part]


def test_indicator_records_parse_no_ft_page_again(spark, sf001):
    plan = jobs.indicator_records(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "resultats" not in plan


def test_dimension_joins_broadcast(spark, sf001):
    plan = _executed_plan(jobs.top_sectors(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_filters_reach_the_scan(spark, sf001):
    df = jobs.ft_page_flatten(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date" in plan or "EqualTo(run_date" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.top_cities_per_job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in jobs.top_cities_per_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_quality_report_law(spark, sf001):
    for r in jobs.ft_quality_report(spark, sf001).collect():
        assert r["published"] + r["unknown_commune"] + r["rejected"] == r["silver"] <= r["entries"]
    for r in jobs.az_quality_report(spark, sf001).collect():
        assert r["entries"] >= r["distinct_rows"] >= r["category_ok"] >= r["cleaned"] >= r["matched"]
        assert r["published"] >= r["matched"]


def test_sector_counts_sum_to_offer_count(spark, sf001):
    total = jobs.offer_count(spark, sf001).first()["nombre_offres"]
    assert jobs.offers_per_sector(spark, sf001).agg(F.sum("nombre_offres")).first()[0] == total


def test_new_offers_add_up(spark, sf001):
    from offerflow.sources import pages as P, tables
    trend = jobs.daily_offer_trend(spark, sf001)
    ft_ids = P.ft_flatten(tables.ft_search_pages(spark, sf001)).where("offer_id is not null").select("offer_id").distinct().count()
    assert trend.where("source = 'ft'").agg(F.sum("new_offers")).first()[0] == ft_ids


def test_dedup_is_idempotent(spark, sf001):
    from offerflow.operators import ft_offers
    silver = jobs.ft_bronze_clean(spark, sf001)
    again = ft_offers.silver(silver)
    assert again.count() == silver.distinct().count()


def test_day_partitioned_landing_prunes_and_matches(spark, sf001, scratch):
    """Pages landed in run_date partitions give the same results, and the
    day filter prunes partitions instead of reading every file."""
    import os
    data = os.path.join(scratch, "landed")
    os.makedirs(data)
    for name in ("ft_rome_list", "ft_naf_list", "ft_commune_list", "ft_contract_list"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    pages = spark.read.parquet(os.path.join(sf001, "ft_search_pages.parquet"))
    pages.write.partitionBy("run_date").parquet(os.path.join(data, "ft_search_pages.parquet"))
    got = jobs.top_cities(spark, data)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in jobs.top_cities(spark, sf001).collect())
    plan = jobs.ft_page_flatten(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
