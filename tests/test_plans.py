"""End-to-end daily jobs: reruns, strict failures, resumable backfills."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from offerflow import jobs
from offerflow.sources import files


def _sorted(df, drop=()):
    return sorted((tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect()), key=repr)


def test_ft_daily_load_rerun_gives_same_outputs(spark, sf001, scratch):
    a = _sorted(jobs.ft_daily_load(spark, sf001, out_root=scratch), ("id_offre",))
    bronze1 = spark.read.text(os.path.join(scratch, "ft_bronze")).count()
    b = _sorted(jobs.ft_daily_load(spark, sf001, out_root=scratch), ("id_offre",))
    bronze2 = spark.read.text(os.path.join(scratch, "ft_bronze")).count()
    assert a == b and bronze1 == bronze2
    assert a == _sorted(jobs.ft_offer_publish(spark, sf001), ("id_offre",))
    silver = files.read_ft_silver(spark, os.path.join(scratch, "ft_silver")).drop("run_date")
    assert _sorted(silver) == _sorted(jobs.ft_bronze_clean(spark, sf001))


def test_az_daily_load_writes_one_header(spark, sf001, scratch):
    first = _sorted(jobs.az_daily_load(spark, sf001, out_root=scratch))
    again = _sorted(jobs.az_daily_load(spark, sf001, out_root=scratch))
    assert first == again == _sorted(jobs.az_offer_publish(spark, sf001))
    lines = spark.read.text(os.path.join(scratch, "az_bronze")).where("value like '\"title\",%'").count()
    parts = [f for _, _, fs in os.walk(os.path.join(scratch, "az_bronze")) for f in fs if f.endswith(".csv")]
    assert lines == len(parts)


def test_indicator_snapshot_replaces_day(spark, sf001, scratch):
    a = _sorted(jobs.indicator_snapshot(spark, sf001, out_root=scratch))
    b = _sorted(jobs.indicator_snapshot(spark, sf001, out_root=scratch))
    assert a == b and len(a) > 0


def test_commune_export_round_trip(spark, sf001, scratch):
    from offerflow.operators import dimensions
    from offerflow.sources import tables
    got = _sorted(jobs.commune_csv_export(spark, sf001, out_root=scratch))
    want = _sorted(dimensions.commune_export(tables.read_table(spark, sf001, "ft_commune_list"),
                                             dimensions.commune_seeds(spark), 10))
    assert got == want


def test_daily_loads_write_their_side_outputs(spark, sf001, scratch):
    jobs.ft_daily_load(spark, sf001, out_root=scratch).collect()
    jobs.az_daily_load(spark, sf001, out_root=scratch).collect()
    for name in ("ft_bronze", "ft_silver", "ft_quarantine", "ft_searches", "ft_rejects", "ft_orphans", "offre",
                 "az_bronze", "az_quarantine", "az_failed", "az_offres"):
        assert os.path.isdir(os.path.join(scratch, name)), name
    orphans = spark.read.parquet(os.path.join(scratch, "ft_orphans")).drop("run_date")
    assert sorted(r[0] for r in orphans.collect()) == sorted(r[0] for r in jobs.orphan_communes(spark, sf001).collect())
