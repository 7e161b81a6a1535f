"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os

from offerflow.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "top_sectors" in names and "ft_daily_load" in names and "stream_first_sightings" in names


def test_cli_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    main(["top_sectors", sf001, "--out", out, "--format", "parquet"])
    assert spark.read.parquet(out).count() > 0
