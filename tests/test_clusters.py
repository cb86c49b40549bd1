"""k-means labels are fixed points with the expected number of clusters."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from depthkit import schemas
from depthkit.operators import clusters
from depthkit.operators.clusters import kmeans_labels
from depthkit.plans import depth


def is_fixed_point(x, labels):
    means = np.array([x[labels == j].mean(0) for j in range(labels.max() + 1)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), labels]
    return bool((own <= d.min(1) + 1e-9).all())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_labels_are_fixed_point(points):
    x = np.array(points, dtype=float)
    labels = kmeans_labels(x)
    k = min(3, len(np.unique(x, axis=0)))
    assert len(set(labels.tolist())) == k
    assert is_fixed_point(x, labels)
    means = [x[labels == j, 0].mean() for j in range(k)]
    assert means == sorted(means)


def test_deterministic():
    rng = np.random.default_rng(1)
    x = rng.random((200, 2))
    assert (kmeans_labels(x) == kmeans_labels(x.copy())).all()


def test_starts_that_meet_are_followed_once():
    groups = [np.random.default_rng(2).normal(center, 1, (50, 2)) for center in (0, 100, 200)]
    cols = np.concatenate(groups).T
    with_each_group_first = np.array([[cols.T[i], cols.T[50 + i], cols.T[100 + i]] for i in range(10)])
    (labels,) = clusters._lloyd(cols, with_each_group_first)
    assert labels.tolist() == [0] * 50 + [1] * 50 + [2] * 50


def test_price_clusters_fit_each_side_once(spark, tmp_path, capsys):
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{tmp_path}/responses.parquet")
    depth.price_clusters(spark, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [fit(") == 1
