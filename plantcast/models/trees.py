"""Vectorized batch inference for a saved tree ensemble."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Model inputs by feature name: unscaled NumPy arrays for numeric features, Arrow string arrays for categorical ones.
Inputs = dict[str, np.ndarray | pa.Array]


class _CategoricalInput:
    """A categorical feature, dictionary-encoded once per batch so that splits do not rehash its rows."""

    def __init__(self, values: pa.Array) -> None:
        encoded = values.dictionary_encode(null_encoding="encode")
        self._distinct = encoded.dictionary
        self._places = encoded.indices.to_numpy().astype(np.intp)

    def among(self, categories: pa.Array, row_indices: np.ndarray) -> np.ndarray:
        """Return a boolean mask of which of the given rows have a value in `categories`."""
        codes = self._places.take(row_indices)
        is_present, is_match = np.zeros((2, len(self._distinct)), bool)
        is_present[codes] = True
        present_codes = np.flatnonzero(is_present)
        match_indices = (
            pc.index_in(categories, self._distinct.take(present_codes))
            .drop_null()
            .to_numpy()
        )
        is_match[present_codes.take(match_indices)] = True
        return is_match.take(codes)


class Ensemble:
    """A tree ensemble held as flat node arrays, which are cheap to build as views of the model's bundle row."""

    def __init__(self, model: pa.Table) -> None:
        self._base_score = model["base_score"][0].as_py()
        self._scaler = model["scaler"][0].as_py()
        trees = model["trees"][0].values.field("nodes")
        nodes = trees.flatten()
        tree_sizes = trees.value_lengths().to_numpy()
        self._roots = np.cumsum(tree_sizes) - tree_sizes
        self._categories = nodes.field("categories")
        self._features, self._thresholds, self._values = (
            nodes.field(name).to_numpy(zero_copy_only=False)
            for name in ("feature", "threshold", "value")
        )
        self._yes, self._no = (
            nodes.field(name).fill_null(0).to_numpy()
            + np.repeat(self._roots, tree_sizes)
            for name in ("yes_node", "no_node")
        )

    def predict(self, inputs: Inputs) -> np.ndarray:
        """Return each row's prediction: the base score plus the sum of its leaf values."""
        predictions = np.full(len(inputs["week_number"]), self._base_score)
        for _, node, rows in self._visits(inputs):
            if self._features[node] is None:
                predictions[rows] += self._values[node]
        return predictions

    def attribute(self, inputs: Inputs) -> dict[str, np.ndarray]:
        """Decompose each prediction into 'base' and per-feature contributions.

        The change in value from a parent node to its child is attributed to the parent's split feature. A
        contribution is NaN if none of the row's decision paths split on that feature.
        """
        num_rows = len(inputs["week_number"])
        contributions = {name: np.zeros(num_rows) for name in inputs}
        is_used = {name: np.zeros(num_rows, bool) for name in inputs}
        for parent, node, rows in self._visits(inputs):
            if parent is not None:
                contributions[self._features[parent]][rows] += (
                    self._values[node] - self._values[parent]
                )
                is_used[self._features[parent]][rows] = True
        base = np.full(num_rows, self._base_score + self._values[self._roots].sum())
        return {"base": base} | {
            name: np.where(is_used[name], contributions[name], np.nan)
            for name in inputs
        }

    def _visits(self, inputs: Inputs) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Traverse the trees depth-first, yielding (parent, node, row indices) for each node reached."""
        scaled = inputs | {
            s["feature"]: (inputs[s["feature"]] - s["mean"]) / s["scale"]
            for s in self._scaler
        }
        encoded = {
            name: _CategoricalInput(column)
            for name, column in inputs.items()
            if isinstance(column, pa.Array)
        }
        all_rows = np.arange(len(inputs["week_number"]))
        stack = [(None, root, all_rows) for root in self._roots[::-1]]
        while stack:
            parent, node, rows = stack.pop()
            yield parent, node, rows
            if (feature := self._features[node]) is None:
                continue
            if np.isnan(self._thresholds[node]):
                yes_mask = encoded[feature].among(self._categories[node].values, rows)
            else:
                yes_mask = scaled[feature][rows] < self._thresholds[node]
            branches = [
                (self._yes[node], rows[yes_mask]),
                (self._no[node], rows[~yes_mask]),
            ]
            stack += [
                (node, child, child_rows)
                for child, child_rows in branches
                if len(child_rows)
            ]
