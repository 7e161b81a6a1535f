"""History laws: merging days in any order, or again, gives the same table."""

from __future__ import annotations

from offerflow import jobs
from offerflow.sources import tables


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_shuffle_no_descriptions(spark, sf001):
    for job in (jobs.unknown_code_report, jobs.approx_top_communes, jobs.company_name_resolution):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "description_clean" not in plan and "AS description" not in plan


def _files(path):
    import os
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_stored_tables_are_written_only_where_a_day_has_offers(spark, sf001, scratch):
    days = sorted(str(r[0]) for r in tables.ft_search_pages(spark, sf001).select("run_date").distinct().collect())
    for job in (jobs.ft_offer_history_merge, jobs.ft_offer_versions):
        root = f"{scratch}/{job.__name__}"
        job(spark, sf001, root, days[5:])
        job(spark, sf001, root, days[:5])
        before, again = _files(root), job(spark, sf001, root, days[7:8])
        assert _sorted(again) == _sorted(job(spark, sf001))
        buckets = {name.split("bucket=")[1].split("/")[0] for name in _files(root) - before}
        assert 0 < len(buckets) < 64 and before < _files(root)
