"""Postcode matching of AZ offers.

The gazetteer is the national postcode list: its size is fixed by the
country, not by the offer volume, so the offer-to-postcode join is planned
as a broadcast hash join whenever its measured size is under the broadcast
threshold (sort-merge with adaptive skew splitting otherwise; a hot place
such as Paris then gets split across tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerflow import schemas
from offerflow.functions import place_key, to_int
from offerflow.operators.distances import position, written_position
from offerflow.operators.history import offer_history


def gazetteer_pairs(gazetteer: DataFrame, spark: SparkSession) -> DataFrame:
    """Distinct (lower-cased name, postcode text) pairs, then the three
    large cities by plain name appended without deduplicating again."""
    pairs = gazetteer.select(F.lower("nom_de_la_commune").alias("commune"),
                             F.col("code_postal").cast("string").alias("code_postal")).distinct()
    cities = schemas.literal_rows(spark, schemas.CITY_POSTCODES, T.StructType(
        [T.StructField("commune", T.StringType()), T.StructField("code_postal", T.StringType())]))
    return pairs.unionByName(cities)


def place_keys(flat: DataFrame) -> DataFrame:
    """One row per distinct non-null location with its place key."""
    locs = flat.select("location").where(F.col("location").isNotNull()).distinct()
    return locs.select("location", place_key(F.col("location")).alias("commune"))


def with_place_key(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("commune", place_key(F.col("lieu")))


def publish_rows(cleaned: DataFrame, pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The AZ offer table: one row per (cleaned offer, pair) with equal place
    key. An offer whose place has several postcodes appears once per
    postcode, and unmatched offers drop; counts over this table therefore
    count offer-postcode pairs. Columns in ``by`` are kept."""
    joined = with_place_key(cleaned).join(pairs, "commune")
    return joined.select(
        *by, "titre", "description", "secteur", "entreprise",
        to_int(F.col("code_postal")).alias("code_postal"),
        "type_contrat", "salaire_min", "salaire_max", "date_creation",
    )


def unmatched_places(cleaned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Place keys (null included) that found no postcode, with the number of
    cleaned offers lost and the smallest location text among them."""
    keyed = with_place_key(cleaned)
    lost = keyed.join(pairs.select("commune").distinct(), "commune", "left_anti")
    return lost.groupBy("commune").agg(F.count(F.lit(1)).alias("nombre_offres"),
                                       F.min("lieu").alias("exemple_lieu"))


def lost_points(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """offer_id and coordinates (``at``) of the offers whose place found no
    postcode, by their latest sighting. Those without coordinates are left out."""
    offers = offer_history(entries, ["location", "latitude", "longitude"]).withColumn("commune", place_key(F.col("location")))
    lost = offers.join(pairs.select("commune"), "commune", "left_anti")
    return lost.select("offer_id", position(F.col("latitude"), F.col("longitude")).alias("at")).where("at is not null")


def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """The gazetteer's codes with their coordinates (``place_at``), where stated."""
    return gazetteer.select(F.col("code_commune_insee").cast("string").alias("code_commune"), F.col("code_postal").cast("string").alias("code_postal"),
                            written_position(F.col("coordonnees_gps")).alias("place_at")).where("place_at is not null")


def matched_rows(cleaned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cleaned offers whose place key has at least one postcode."""
    return with_place_key(cleaned).join(pairs.select("commune"), "commune", "left_semi")
