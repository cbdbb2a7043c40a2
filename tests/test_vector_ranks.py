"""Test vector rank correlations against pandas, and the data stored during taste dimension selection."""

import numpy as np
import pandas as pd
import pytest

from patronage.operators import ordering
from patronage.operators.taste import informative_dimensions
from patronage.runtime import store


def test_taste_dimension_selection_does_not_store_exploded_vectors(spark, monkeypatch):
    stored_results = []
    monkeypatch.setattr(
        ordering,
        "store",
        lambda df: stored_results.append(store(df)) or stored_results[-1],
    )
    vector_exprs = (
        "array(sin(id), -id, 0D) AS taste_full",
        "array(0D, 1D, sqrt(id)) AS taste_recent",
    )
    customers_df = spark.range(200).selectExpr(
        "1 AS window_id", "id AS customer_id", "id div 4 AS actual_clv", *vector_exprs
    )
    assert informative_dimensions(customers_df, "window_id", 2).collect() == [
        (1, [1, 0], [2, 0])
    ]
    assert max(result.n_rows for result in stored_results) == 200
