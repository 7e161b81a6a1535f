"""Suggested labels on offers that the models have not learned from."""

from __future__ import annotations

from collections import Counter

from offerflow import jobs
from offerflow.operators.classify import suggest_labels


def test_suggestions_beat_the_most_frequent_label(spark, sf001):
    rows = jobs.rome_code_classifier(spark, sf001).collect()
    right = sum(row.predicted == row.actual for row in rows)
    assert len({row.offer_id for row in rows}) == len(rows)
    assert right > 1.5 * max(Counter(row.actual for row in rows).values())


def test_odd_texts_and_no_labels(spark):
    labelled = spark.createDataFrame([("boulanger", "A"), ("boulanger de nuit", "A"), ("infirmier", "B"), (None, None)], "text string, label string")
    asked = spark.createDataFrame([("1", "Infirmier !", "B"), ("2", None, "A"), ("3", "", None)], "offer_id string, text string, actual string")
    assert sorted(tuple(r) for r in suggest_labels(labelled, asked).select("offer_id", "predicted").collect()) == [("1", "B"), ("2", "A"), ("3", "A")]
    assert {r.predicted for r in suggest_labels(labelled.limit(0), asked).collect()} == {None}
