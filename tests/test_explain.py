import itertools
import math

import numpy as np
import pytest

from signalfold.operators.explain import Tree, forest_expected_value, forest_shap, tree_shap


def _tree():
    # made-up depth-3 tree over three features: node arrays with covers and leaf values
    left = np.array([1, 3, 5, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, -1, -1, -1])
    feature = np.array([0, 1, 2, 0, 0, 0, 0])
    threshold = np.array([0.5, 0.3, 0.7, 0, 0, 0, 0])
    cover = np.array([100.0, 60.0, 40.0, 25.0, 35.0, 10.0, 30.0])
    value = np.array([0.0, 0.0, 0.0, 0.1, 0.6, 0.9, 0.2])
    return Tree(left, right, feature, threshold, value, cover)


def _cond_expectation(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    if f in subset:
        nxt = tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j]
        return _cond_expectation(tree, x, subset, nxt)
    lc, rc = tree.left[j], tree.right[j]
    return (
        tree.cover[lc] * _cond_expectation(tree, x, subset, lc)
        + tree.cover[rc] * _cond_expectation(tree, x, subset, rc)
    ) / tree.cover[j]


def _brute_force(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += weight * (
                    _cond_expectation(tree, x, set(s) | {i}) - _cond_expectation(tree, x, set(s))
                )
    return phi


@pytest.mark.parametrize("x", [[0.2, 0.1, 0.9], [0.8, 0.9, 0.1], [0.4, 0.5, 0.75]])
def test_tree_shap_matches_brute_force(x):
    tree = _tree()
    x = np.array(x)
    assert np.allclose(tree_shap(tree, x, 3), _brute_force(tree, x, 3), atol=1e-12)


def test_local_accuracy_of_forest():
    trees = [_tree(), _tree()]
    trees[1].value = np.array([0, 0, 0, 0.5, 0.4, 0.3, 0.8])
    x = np.array([0.9, 0.2, 0.95])
    phi = forest_shap(trees, x, 3)
    prediction = np.mean([t.predict(x) for t in trees])
    assert forest_expected_value(trees) + phi.sum() == pytest.approx(prediction, abs=1e-9)


def test_attributions_of_a_saved_forest_add_up(spark):
    import os
    import tempfile

    from signalfold.operators import classify, explain
    from signalfold.operators.forest import Forest

    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, label int, a double, b double, c double")
    model = classify.fit_forest(df, ["a", "b", "c"], "label", trees=8, min_leaf=5)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "forest")
    model.save(path)
    trees = explain.trees_of(Forest.load(spark, path, ["a", "b", "c"]))
    assert len(trees) == 8
    probe = df.where("id < 5")
    probs = {r.id: r.probability for r in model.probability(probe).collect()}
    attr = explain.attributions(probe, trees, ["a", "b", "c"], key="id").toPandas()
    base = explain.forest_expected_value(trees)
    for key, group in attr.groupby("id"):
        assert base + group["shap_value"].sum() == pytest.approx(probs[key], abs=1e-6)
        x_row = np.array([float(v) for v in group.sort_values("feature")["value"]])
        assert np.mean([t.predict(x_row) for t in trees]) == pytest.approx(probs[key], abs=1e-9)
