"""Connected components on built graphs; approximate aggregates within their
stated bounds of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerflow import jobs


def test_approx_within_bounds(spark, sf001):
    from offerflow.sources import pages as P, tables
    ft = P.ft_flatten(tables.ft_search_pages(spark, sf001))
    exact = dict(ft.where("offer_id is not null").groupBy("run_date").agg(F.countDistinct("offer_id")).collect())
    for d, est in jobs.approx_daily_distinct_offers(spark, sf001).collect():
        assert abs(est - exact[d]) <= 0.02 * exact[d]
    az = P.az_flatten(tables.az_search_pages(spark, sf001))
    exact = {r[0]: r[1] for r in az.groupBy("category").agg(F.countDistinct("company")).collect()}
    for cat, est in jobs.approx_distinct_companies_per_sector(spark, sf001).collect():
        assert abs(est - exact[cat]) <= 0.05 * exact[cat]


def test_salary_quantiles_are_group_values_near_rank(spark, sf001):
    import math
    from offerflow import schemas
    from offerflow.operators import az_offers
    from offerflow.sources import pages as P, tables
    flat = P.az_flatten(tables.az_search_pages(spark, sf001))
    cleaned = az_offers.clean(flat.select("run_date", *schemas.AZ_OFFER_COLUMNS), by=("run_date",))
    values = {}
    for s, v in cleaned.where("salaire_max is not null").select("secteur", "salaire_max").collect():
        values.setdefault(s, []).append(v)
    for r in jobs.approx_salary_quantiles(spark, sf001).collect():
        vs = sorted(values[r["secteur"]])
        n = len(vs)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert any(abs(k - math.ceil(p * n)) <= 0.01 * n + 1e-9 for k in ranks)
