"""Laws of the model sweeps on the sf0.01 zones: labels cover 0..k-1, k-means is at a fixed point."""

import numpy as np
import pytest

from meterline.operators import sweeps
from meterline.plans import reports
from tests.conftest import sf_dir

DATA = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def points(spark):
    pts = reports._points(spark, DATA)
    rows = pts.orderBy("zone_id").collect()
    return pts, {r["zone_id"]: np.array(r["features"]) for r in rows}


def test_kmeans_sweep_laws(spark, points):
    pts, vec = points
    labels = sweeps.kmeans_sweep(pts, ks=(3, 5, 8), n_init=3).collect()
    by_model = {}
    for r in labels:
        by_model.setdefault(r["model"], {})[r["zone_id"]] = r["cluster"]
    assert sorted(by_model) == ["kmeans_k3", "kmeans_k5", "kmeans_k8"]
    for model, lab in by_model.items():
        k = int(model.split("k")[-1])
        assert set(lab) == set(vec) and set(lab.values()) == set(range(k))
        means = {c: np.mean([vec[z] for z, cc in lab.items() if cc == c], axis=0) for c in range(k)}
        for z, c in lab.items():
            own = np.linalg.norm(vec[z] - means[c])
            assert all(own <= np.linalg.norm(vec[z] - means[o]) + 1e-9 for o in range(k))


def test_gmm_sweep_gives_hard_labels(spark, points):
    pts, vec = points
    labels = sweeps.gmm_sweep(pts, ks=(3, 4)).collect()
    for k in (3, 4):
        lab = [r for r in labels if r["model"] == f"gmm_k{k}"]
        assert len(lab) == len(vec)
        assert all(0 <= r["cluster"] < k for r in lab)


@pytest.fixture(scope="module")
def repeated(spark):
    """Twenty points at each of four corners: no two of a corner differ."""
    corners = [(0.0, 0.0, 0.0), (9.0, 0.0, 0.0), (0.0, 9.0, 0.0), (9.0, 9.0, 0.0)]
    return spark.createDataFrame([(i, list(corners[i % 4])) for i in range(80)], "zone_id int, features array<double>")


def test_repeated_points_share_clusters(spark, repeated):
    for labels in (sweeps.kmeans_sweep(repeated, ks=(4,)), sweeps.gmm_sweep(repeated, ks=(4, 6))):
        for model in {r["model"] for r in labels.select("model").distinct().collect()}:
            by_corner = {}
            for r in labels.where(labels["model"] == model).collect():
                by_corner.setdefault(r["zone_id"] % 4, set()).add(r["cluster"])
            assert all(len(c) == 1 for c in by_corner.values())
            assert len(set.union(*by_corner.values())) == 4
    assert sweeps.kmeans_sweep(repeated.limit(0)).count() == sweeps.gmm_sweep(repeated.limit(2)).count() == 0


def test_mixtures_reach_a_fixed_point(spark, points, caplog):
    """No fit stops at the step limit, and one more step changes the log-likelihood by no more than the tolerance."""
    seen = []
    settle = sweeps._settle

    def watch(held, models, *args):
        settle(held, models, *args)
        seen.extend((m, sweeps._add_up(held, m.measure)[0]) for m in models if isinstance(m, sweeps.Mixture))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sweeps, "_settle", watch)
        sweeps.gmm_sweep(points[0]).count()
    assert [m.k for m, _ in seen] == list(range(3, 11)) and "still changed" not in caplog.text
    assert all(abs(now - m.likelihood) <= m.tolerance for m, now in seen)


def test_empty_cluster_takes_the_farthest_point():
    x = np.array([[0.0], [1.0], [2.0], [50.0]])
    model = sweeps.Means(2, np.array([[1.0], [-900.0]]))
    assert model.update(model.measure(x), x) and 50.0 in model.centres
