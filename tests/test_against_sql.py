"""Every job that has DuckDB SQL of its result gives the same rows as the SQL."""

from __future__ import annotations

import pytest

from offerflow import jobs, jobs_sql
from tests.helpers import assert_same, duck

CASES = {
    "ft_page_flatten": (), "ft_bronze_clean": (), "ft_load_rejects": (),
    "ft_offer_publish": ("id_offre",), "orphan_communes": (), "commune_dimension": (),
    "commune_csv_export": (), "dimension_refresh": (), "ft_request_grid": (),
    "top_sectors": (), "top_jobs": (), "top_cities": (), "top_cities_for_keywords": (),
    "top_cities_for_job": (), "top_cities_per_job": (), "keyword_offers": ("id_offre",),
    "offers_per_department": (), "contract_mix_per_sector": (), "top_companies": (),
    "az_page_flatten": (), "az_offer_clean": (), "az_place_key": (), "gazetteer_prepare": (),
    "az_offer_publish": (), "az_unmatched_places": (), "offer_count": (), "sector_list": (),
    "offers_by_sector_id": (), "offers_per_sector": (), "max_salary_per_sector": (),
    "salary_range_per_sector": (),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same(df, con, sql, CASES[name])


MORE = {
    "ft_search_outcome": (), "az_search_outcome": (), "ft_refetch_plan": (), "az_refetch_plan": (),
    "late_page_report": (), "daily_offer_trend": (), "unknown_code_report": (), "page_schema_audit": (),
    "ft_offer_history_merge": (), "az_offer_history_merge": (), "ft_offer_versions": (),
    "approx_top_communes": (), "ft_quality_report": (), "az_quality_report": (),
    "approx_daily_distinct_offers": (), "az_daily_load": (), "ft_backfill": (), "az_backfill": (),
    "ft_bronze_scan": (), "az_json_dump": (), "indicator_snapshot": (), "indicator_records": (),
    "ft_page_stream_ingest": (), "az_page_stream_ingest": (), "stream_offers_per_category": (),
    "ft_offer_archive": (), "az_offer_archive": (), "commune_offer_trend": (), "ft_salary_amounts": (),
    "ft_salary_per_job": (), "department_monthly_report": (), "az_offer_rome_codes": (), "combined_offers": (), "az_nearest_place": (),
    "ft_open_offers": (), "ft_vacancy_duration": (), "job_key_terms": (),
    "stream_first_sightings": (), "az_repost_clusters": (), "cross_source_offer_match": (),
}


@pytest.mark.parametrize("name", sorted(MORE))
def test_report_matches_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    sql = getattr(jobs_sql, name.upper() + "_SQL")
    assert_same(df, con, sql, MORE[name])


ODD = sorted(set(CASES) | set(MORE))


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_tables(spark, name):
    """The same comparisons on a small copy of the tables with nulls,
    repeated rows and repeated keys, when that copy is present."""
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    ignore = ("id_offre",) if name in ("ft_offer_publish", "keyword_offers") else ()
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), getattr(jobs_sql, name.upper() + "_SQL"), ignore)
