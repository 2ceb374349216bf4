"""Fitting the scoring models on Spark.

Process network (7 inputs, 8 rectified hidden units, 1 linear output). The hidden
layer is fixed before fitting: seven units follow one standardised input each with
a bias that keeps them active over the data (together they carry the linear
structure), and one unit is a hinge on a seeded random direction. The output layer
is then the exact ridge least-squares solution, from one aggregation pass that
sums the 9 x 9 Gram matrix and the 9 cross-products with the label (partial sums
per task, so any data size is one scan). The small solve runs on the driver.

Spectrum trees: Spark ML's gradient-boosted regression trees on the scaled band
derivatives, exported to the node layout the scorer reads. Spark splits go left
when x <= t; the scorer goes left when x < t', so t' is the next double above t.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatstream.operators.models import ProcessNetwork, SpectrumModel, Tree

HIDDEN_UNITS = 8
LINEAR_BIAS = 8.0


def initial_hidden_layer(n_inputs: int = 7, hidden: int = HIDDEN_UNITS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Fixed hidden weights: identity-like units with a large bias, then seeded hinges."""
    rng = np.random.default_rng(seed)
    w0 = np.zeros((hidden, n_inputs))
    b0 = np.zeros(hidden)
    for j in range(hidden):
        if j < n_inputs:
            w0[j, j] = 1.0
            b0[j] = LINEAR_BIAS
        else:
            d = rng.normal(size=n_inputs)
            w0[j] = d / np.linalg.norm(d)
    return w0, b0


def hidden_columns(x: list[Column], offset, scale, w0: np.ndarray, b0: np.ndarray) -> list[Column]:
    z = [(xi - F.lit(float(o))) / F.lit(float(s)) for xi, o, s in zip(x, offset, scale)]
    out = []
    for j in range(w0.shape[0]):
        pre = F.lit(float(b0[j]))
        for i, zi in enumerate(z):
            if w0[j, i] != 0.0:
                pre = pre + F.lit(float(w0[j, i])) * zi
        out.append(F.greatest(F.lit(0.0), pre))
    return out


def fit_output_layer(train: DataFrame, hidden: list[Column], label: Column, ridge: float = 1e-6) -> tuple[np.ndarray, float]:
    """Exact ridge least squares of the label on [hidden units, 1], in one aggregation pass."""
    feats = hidden + [F.lit(1.0)]
    k = len(feats)
    staged = train.select(*[f.alias(f"h{i}") for i, f in enumerate(feats)], label.alias("y"))
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"h{i}") * F.col(f"h{j}")).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(F.col(f"h{i}") * F.col("y")).alias(f"c_{i}"))
    sums = staged.agg(*aggs).first()
    gram = np.zeros((k, k))
    rhs = np.zeros(k)
    for i in range(k):
        rhs[i] = sums[f"c_{i}"] or 0.0
        for j in range(i, k):
            gram[i, j] = gram[j, i] = sums[f"g_{i}_{j}"] or 0.0
    n = max(gram[k - 1, k - 1], 1.0)
    reg = ridge * n * np.eye(k)
    reg[k - 1, k - 1] = 0.0
    coef = np.linalg.lstsq(gram + reg, rhs, rcond=None)[0]
    return coef[:-1], float(coef[-1])


def fit_process_network(train: DataFrame, inputs: list[Column], label: Column, offset, scale,
                        seed: int = 7) -> ProcessNetwork:
    w0, b0 = initial_hidden_layer(len(inputs), HIDDEN_UNITS, seed)
    hidden = hidden_columns(inputs, offset, scale, w0, b0)
    w1, b1 = fit_output_layer(train, hidden, label)
    return ProcessNetwork(offset=np.asarray(offset, float), scale=np.asarray(scale, float), w0=w0, b0=b0,
                          w1=np.asarray(w1, float), b1=b1)


def export_gbt(model, offset, scale) -> SpectrumModel:
    """A fitted `GBTRegressionModel` as a `SpectrumModel` (tree weights folded into leaves)."""
    trees = []
    for weight, tree in zip(model.treeWeights, model.trees):
        feature, threshold, left, right, leaf = {}, {}, {}, {}, {}
        counter = [0]

        def walk(node) -> int:
            me = counter[0]
            counter[0] += 1
            if node.getClass().getSimpleName() == "LeafNode":
                leaf[me] = float(weight) * float(node.prediction())
                return me
            split = node.split()
            feature[me] = int(split.featureIndex())
            threshold[me] = float(np.nextafter(float(split.threshold()), np.inf))
            left[me] = walk(node.leftChild())
            right[me] = walk(node.rightChild())
            return me

        walk(tree._java_obj.rootNode())
        trees.append(Tree(feature, threshold, left, right, leaf))
    return SpectrumModel(offset=np.asarray(offset, float), scale=np.asarray(scale, float), base_score=0.0,
                         trees=trees)


def tree_rows(model: SpectrumModel, name: str = "spectrum") -> list[tuple]:
    """The trees in the `tree_nodes` layout (model, tree, node, feature, threshold, left, right, leaf)."""
    rows = []
    for t_id, t in enumerate(model.trees):
        for node in sorted(set(t.leaf) | set(t.feature)):
            if node in t.leaf:
                rows.append((name, t_id, node, None, None, None, None, t.leaf[node]))
            else:
                rows.append((name, t_id, node, t.feature[node], t.threshold[node], t.left[node], t.right[node], None))
    return rows


def spectrum_weight_rows(model: SpectrumModel, name: str = "spectrum") -> list[tuple]:
    rows = [(name, "scaler_offset", 0, i, float(v)) for i, v in enumerate(model.offset)]
    rows += [(name, "scaler_scale", 0, i, float(v)) for i, v in enumerate(model.scale)]
    rows.append((name, "base_score", 0, 0, float(model.base_score)))
    return rows
