"""Archived days: replaced as a whole, and read by the indicators."""

import datetime as dt

import pytest

from offerflow import jobs
from offerflow.sources import dated, tables

D = [dt.date(2026, 1, day) for day in range(1, 5)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_load_replaces_its_days_and_no_others(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, "run_date date, offer string")
    schema = table([]).schema
    assert dated.read_days(spark, scratch, schema).count() == 0
    dated.replace_days(table([(D[0], "a"), (D[0], "a"), (D[1], "b"), (D[2], "c")]), scratch, D[:3])
    # The second day has no rows any more, the fourth never had any.
    dated.replace_days(table([(D[0], "d")]), scratch, [D[0], D[1], D[3]])
    assert rows_of(dated.read_days(spark, scratch, schema)) == [(D[0], "d"), (D[2], "c")]
    assert rows_of(dated.read_days(spark, scratch, schema, [D[1], D[2]])) == [(D[2], "c")]
    assert dated.loaded_days(spark, scratch) == D
    # A load that stopped before it was recorded.
    table([(D[0], "partial")]).write.partitionBy("run_date").parquet(f"{scratch}/rows/version=9999999999999999999"[:-1])
    assert rows_of(dated.read_days(spark, scratch, schema)) == [(D[0], "d"), (D[2], "c")]


def test_days_added_singly_in_any_order_give_the_same_archive(spark, sf0001, scratch):
    whole = rows_of(jobs.ft_offer_archive(spark, sf0001))
    days = sorted({row[0] for row in whole}, reverse=True)
    for first, last in ((days[0], days[0]), (days[-1], days[1]), (days[0], days[0])):
        found = jobs.ft_offer_archive(spark, sf0001, f"{scratch}/ft", first, str(last))
    assert rows_of(found) == whole


@pytest.mark.parametrize("source, names", [("ft", ["top_sectors", "top_jobs", "top_cities"]),
                                           ("az", ["offer_count", "sector_list", "offers_per_sector", "max_salary_per_sector"])])
def test_indicators_of_archived_days_equal_those_of_the_pages(spark, sf0001, scratch, source, names):
    day = tables.latest_collection_day(getattr(tables, f"{source}_search_pages")(spark, sf0001), [200])
    getattr(jobs, f"{source}_offer_archive")(spark, sf0001, scratch)
    for name in names:
        job = getattr(jobs, name)
        assert rows_of(job(spark, sf0001, day, archive=scratch)) == rows_of(job(spark, sf0001, day))
