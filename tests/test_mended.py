from pyspark.sql import functions as F

from offerflow.operators import components, ordering
from offerflow.sources import fetch, files


def test_numbering_keeps_every_row_of_a_long_list(spark, scratch):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000).alias("list_pos"))
    ordering.dense_row_number(rows, [F.col("list_pos").asc()], "row_pos").write.parquet(f"{scratch}/list")
    out = spark.read.parquet(f"{scratch}/list")
    assert out.count() == 200_000
    assert out.where("row_pos <> list_pos").count() == 0


def test_a_long_chain_is_one_component(spark):
    chain = [(k, k + 1) for k in range(300)] + [(1000, 1001), (5, 5), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {k: 0 for k in range(1, 301)} | {1001: 1000}


def test_a_rerun_without_rows_empties_only_its_day(spark, scratch):
    row = spark.createDataFrame([("1",)], "offer_id string")
    day = lambda d, rows: files._overwrite_days(rows, scratch, d)
    for d in ("2026-05-01", "2026-05-02"):
        writer, path = day(d, row)
        writer.parquet(path)
    writer, path = day("2026-05-01", row.limit(0))
    writer.parquet(path)
    assert [str(r.run_date) for r in spark.read.parquet(scratch).collect()] == ["2026-05-02"]


def test_page_ids_of_two_runs_differ(spark):
    ids = [{r[0] for r in spark.range(50).select(fetch.new_page_ids(run)).collect()} for run in (1, 2)]
    assert len(ids[0] | ids[1]) == 100
