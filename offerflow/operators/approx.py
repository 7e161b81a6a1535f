"""Approximate aggregates with stated error bounds, for volumes where exact
distinct counts or quantiles would need a full shuffle of every value.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are merged map-side, so each group costs a
fixed-size sketch in the shuffle whatever its size; a hot group of a third
of all rows does not grow any task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (2^16 registers).
# Spark's sketch has no sparse mode, so at small counts a single register
# collision is the whole error: 1 in 20 is 5%, within the employer bound.
RSD_5_PERCENT = 0.005

# Rank accuracy of the quantile sketch: 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def daily_distinct_offers(flat_all: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct offer ids per collection day, within 2%.

    A 2% bound must hold for small days too, where a fixed-size sketch is
    dominated by register collisions (one collision among 32 ids is 3%).
    By default the count is therefore exact, as a two-level aggregation:
    (day, id) pairs are deduplicated map-side before the first shuffle,
    then counted per day. Pass ``rsd`` to use a HyperLogLog++ sketch
    instead when every day holds many thousands of ids."""
    f = flat_all.where(F.col("offer_id").isNotNull())
    if rsd is not None:
        return f.groupBy("run_date").agg(F.approx_count_distinct("offer_id", rsd).cast("double").alias("offers"))
    pairs = f.select("run_date", "offer_id").distinct()
    return pairs.groupBy("run_date").agg(F.count(F.lit(1)).cast("double").alias("offers"))


def distinct_companies_per_category(flat_all: DataFrame) -> DataFrame:
    """Estimated distinct company texts per category label (within 5%);
    the null label is a group; groups without a company give 0."""
    return flat_all.groupBy("category").agg(
        F.approx_count_distinct("company", RSD_5_PERCENT).cast("double").alias("companies"))


def salary_quartiles(cleaned_all: DataFrame) -> DataFrame:
    """Approximate quartiles of the maximum salary per sector, as values of
    the sector's salaries."""
    v = cleaned_all.where(F.col("salaire_max").isNotNull())
    q = F.percentile_approx("salaire_max", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    g = v.groupBy("secteur").agg(q.alias("q"))
    return g.select("secteur", F.col("q")[0].cast("float").alias("q1"), F.col("q")[1].cast("float").alias("median"),
                    F.col("q")[2].cast("float").alias("q3"))


def heavy_communes(flat_all: DataFrame, share: float = 0.01) -> DataFrame:
    """Commune codes (null included) carrying at least ``share`` of all FT
    entries, with their counts.

    Counts are exact: one aggregation keyed by commune, combined map-side,
    so memory is bounded by the number of distinct communes (a national
    code list); the total is summed over those per-commune counts."""
    counts = flat_all.groupBy("lieuTravail").agg(F.count(F.lit(1)).alias("n"))
    j = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return (j.where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("lieuTravail", F.col("n").cast("double").alias("entries")))
