"""Matching the centroids of two models, and models of empty tables."""

import itertools
import random

import pytest

from strata.operators.kmeans import SegmentModel
from strata.plans import gold, quality


def model(centres, shares, vocabulary, rows, mean=100.0, deviation=10.0):
    return SegmentModel(["amount"], "item_category", [mean], [deviation], vocabulary, [[c] for c in centres], shares, {"rows": rows})


def test_stored_and_refitted_models_of_purchases(spark, small_dir):
    rows = gold.segment_model_drift(spark, small_dir).collect()
    assert len(rows) == 5 and all(r["drift"] >= 0 for r in rows)
    for share in ("row_share", "refit_row_share"):
        assert sum(r[share] for r in rows) == pytest.approx(1.0)
