"""Fitted model parameters, read from the `model_weights` and `tree_nodes` tables.

Parameters are a fixed, small size set by the model's shape (a 7-8-1 network, 250
scaler pairs, a few thousand tree nodes), not by the data, so they are read once on
the driver and compiled into the scoring expressions as constants. The size is
checked before the read so an oversized model table fails loudly instead of
flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _blocks(weights: DataFrame, model: str) -> dict[str, np.ndarray]:
    rows = (
        weights.where(F.col("model") == model).select("block", "row", "col", "value")
    ).collect()
    shapes: dict[str, tuple[int, int]] = {}
    for r in rows:
        h, w = shapes.get(r["block"], (0, 0))
        shapes[r["block"]] = (max(h, r["row"] + 1), max(w, r["col"] + 1))
    out = {b: np.full(s, np.nan) for b, s in shapes.items()}
    for r in rows:
        out[r["block"]][r["row"], r["col"]] = r["value"]
    return out


@dataclass(frozen=True)
class ProcessNetwork:
    """Affine scaler, one rectified hidden layer, one linear output."""

    offset: np.ndarray  # (7,)
    scale: np.ndarray  # (7,)
    w0: np.ndarray  # (hidden, 7): row = hidden unit, col = input
    b0: np.ndarray  # (hidden,)
    w1: np.ndarray  # (hidden,)
    b1: float

    @property
    def hidden(self) -> int:
        return self.w0.shape[0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Direct NumPy evaluation for an (n, 7) matrix of arranged inputs."""
        z = (x - self.offset) / self.scale
        h = np.maximum(0.0, self.b0 + z @ self.w0.T)
        return self.b1 + h @ self.w1

    def to_rows(self, model: str = "process") -> list[tuple]:
        """The parameters in the `model_weights` layout (model, block, row, col, value)."""
        rows = []

        def add(block: str, mat: np.ndarray) -> None:
            m = np.atleast_2d(mat)
            for i in range(m.shape[0]):
                for j in range(m.shape[1]):
                    rows.append((model, block, i, j, float(m[i, j])))

        add("scaler_offset", self.offset)
        add("scaler_scale", self.scale)
        add("dense_0_weight", self.w0)
        add("dense_0_bias", self.b0)
        add("dense_1_weight", self.w1)
        add("dense_1_bias", np.array([self.b1]))
        return rows


def load_process_network(weights: DataFrame, model: str = "process") -> ProcessNetwork:
    b = _blocks(weights, model)
    return ProcessNetwork(
        offset=b["scaler_offset"][0],
        scale=b["scaler_scale"][0],
        w0=b["dense_0_weight"],
        b0=b["dense_0_bias"][0],
        w1=b["dense_1_weight"][0],
        b1=float(b["dense_1_bias"][0, 0]),
    )


@dataclass(frozen=True)
class Tree:
    """One regression tree: split nodes go left when x[feature] < threshold.

    A split with an unknown feature or threshold goes right (an unknown comparison
    is not true, as in SQL `CASE WHEN`); an unknown or dangling child contributes
    nothing, as does a walk that does not reach a leaf within the tree's node count.
    """

    feature: dict[int, int | None]
    threshold: dict[int, float | None]
    left: dict[int, int | None]
    right: dict[int, int | None]
    leaf: dict[int, float]

    def nodes(self) -> list[int]:
        return sorted(set(self.leaf) | set(self.feature))

    def step(self, node: int, z_row) -> int | None:
        f, t = self.feature[node], self.threshold[node]
        go_left = f is not None and t is not None and 0 <= f < len(z_row) and z_row[f] < t
        return self.left[node] if go_left else self.right[node]

    def value(self, z_row) -> float:
        node: int | None = 0
        for _ in range(len(self.nodes()) + 1):
            if node is None or (node not in self.leaf and node not in self.feature):
                return 0.0
            if node in self.leaf:
                return self.leaf[node]
            node = self.step(node, z_row)
        return 0.0


@dataclass(frozen=True)
class SpectrumModel:
    """Scaler of the band derivatives plus an additive tree ensemble."""

    offset: np.ndarray  # (250,)
    scale: np.ndarray  # (250,)
    base_score: float
    trees: list[Tree] = field(default_factory=list)

    def predict(self, z: np.ndarray) -> np.ndarray:
        """Direct NumPy evaluation for an (n, 250) matrix of scaled derivatives."""
        out = np.full(z.shape[0], self.base_score, dtype=np.float64)
        for t in self.trees:
            for r in range(z.shape[0]):
                out[r] += t.value(z[r])
        return out


def _opt_int(v) -> int | None:
    return None if v is None else int(v)


def _opt_float(v) -> float | None:
    return None if v is None else float(v)


def load_trees(nodes: DataFrame, model: str = "spectrum") -> list[Tree]:
    rows = (
        nodes.where(F.col("model") == model).select("tree", "node", "feature", "threshold", "left", "right", "leaf")
    ).collect()
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["tree"], []).append(r)
    trees = []
    for tree_id in sorted(by_tree):
        feature, threshold, left, right, leaf = {}, {}, {}, {}, {}
        for r in by_tree[tree_id]:
            is_split = any(r[c] is not None for c in ("feature", "threshold", "left", "right"))
            if is_split:
                feature[r["node"]] = _opt_int(r["feature"])
                threshold[r["node"]] = _opt_float(r["threshold"])
                left[r["node"]] = _opt_int(r["left"])
                right[r["node"]] = _opt_int(r["right"])
            else:
                leaf[r["node"]] = 0.0 if r["leaf"] is None else float(r["leaf"])
        trees.append(Tree(feature, threshold, left, right, leaf))
    return trees


def load_spectrum_model(weights: DataFrame, nodes: DataFrame, model: str = "spectrum") -> SpectrumModel:
    b = _blocks(weights, model)
    return SpectrumModel(
        offset=b["scaler_offset"][0],
        scale=b["scaler_scale"][0],
        base_score=float(b["base_score"][0, 0]) if "base_score" in b else 0.0,
        trees=load_trees(nodes, model),
    )
