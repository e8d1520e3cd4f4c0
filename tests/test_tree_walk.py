"""Tests for tree traversal with a synthetic saved model, on data with few items and many weeks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantcast.models.trees import Ensemble


def test_categorical_split_looks_up_each_distinct_item_once(monkeypatch):
    lookup_sizes = []

    def make_spy(lookup_fn):
        return lambda values, value_set: (
            lookup_sizes.append(len(values) + len(value_set)),
            lookup_fn(values, value_set),
        )[1]

    for name in ("is_in", "index_in"):
        monkeypatch.setattr(pc, name, make_spy(getattr(pc, name)))
    nodes = [
        {
            "feature": "week_number",
            "threshold": 4.0,
            "categories": None,
            "yes_node": 1,
            "no_node": 2,
            "value": 0.0,
        },
        {"value": 1.0},
        {
            "feature": "item_code",
            "categories": ["B", "Z"],
            "yes_node": 3,
            "no_node": 4,
            "value": 0.0,
        },
        {"value": 2.0},
        {"value": 3.0},
    ]
    scaler = [{"feature": "week_number", "mean": 0.0, "scale": 1.0}]
    model = Ensemble(
        pa.Table.from_pylist(
            [{"base_score": 0.0, "scaler": scaler, "trees": [{"nodes": nodes}]}]
        )
    )
    items = pa.array(["Z"] * 4 + ["A", "B", None] * 100)
    predictions = model.predict(
        {"week_number": np.arange(len(items)), "item_code": items}
    )
    assert predictions.tolist() == [1.0] * 4 + [3.0, 2.0, 3.0] * 100
    assert lookup_sizes == [2 + 3]
