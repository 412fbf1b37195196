"""Scaling, k-means, silhouette and cluster recommendations."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadenza.functions.vectors import PORTION_BYTES, matrix_to_list_array, portions, squared_distances
from cadenza.operators import clustering as C
from cadenza.plans import clustering as PC

DOC_SCHEMA = ("_id struct<oid:string>, filename string, audio_file string, features array<double>, "
              "genre string, extracted_at timestamp")

SIX = [("a.mp3", [0, 100, 7]), ("b.mp3", [1, 110, 7]), ("c.mp3", [0, 120, 7]),
       ("d.mp3", [10, 200, 7]), ("e.mp3", [9, 190, 7]), ("f.mp3", [10, 180, 7])]


def docs_frame(spark, rows):
    """Feature documents from (filename, features) pairs; oids follow row order."""
    t0 = dt.datetime(2024, 1, 1)
    data = [({"oid": f"{i:024x}"}, name, None,
             None if feats is None else [None if x is None else float(x) for x in feats],
             None, t0 + dt.timedelta(days=i)) for i, (name, feats) in enumerate(rows)]
    return spark.createDataFrame(data, DOC_SCHEMA)


@pytest.fixture(scope="module")
def six_run(spark):
    folder = PC.run_folder(spark, "test-six")
    return PC.run_clustering(spark, docs_frame(spark, SIX), folder, dim=3, k=2, seed=42)


def test_six_tracks_scaling(spark, six_run):
    scaled = {r["oid"]: r["scaled"] for r in six_run.store.scaled(spark).collect()}
    assert scaled[f"{0:024x}"] == pytest.approx([0.0, 0.0, 0.5])
    assert scaled[f"{1:024x}"] == pytest.approx([0.1, 0.1, 0.5])
    assert scaled[f"{4:024x}"] == pytest.approx([0.9, 0.9, 0.5])


def test_six_tracks_clusters_and_silhouette(spark, six_run):
    rows = six_run.assignments(spark).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], set()).add(r["filename"])
    assert sorted(map(sorted, groups.values())) == [["a.mp3", "b.mp3", "c.mp3"], ["d.mp3", "e.mp3", "f.mp3"]]
    centers = sorted(map(tuple, six_run.centers))
    assert centers[0] == pytest.approx((1 / 30, 0.1, 0.5))
    assert centers[1] == pytest.approx((29 / 30, 0.9, 0.5))
    assert six_run.silhouette == pytest.approx(0.982558, abs=1e-6)


def test_seed_is_scaled_before_prediction(spark, six_run):
    """The raw vector of a.mp3 is nearer the high centre; scaled, it is in its own cluster."""
    raw = np.array([0.0, 100.0, 7.0])
    stored = six_run.assignments(spark).filter(F.col("filename") == "a.mp3").first()["cluster"]
    assert int(np.argmin(((six_run.centers - raw) ** 2).sum(1))) != stored
    seed = docs_frame(spark, SIX[:1]).withColumn("oid", F.col("_id.oid")).select("oid", "features")
    predicted = C.predict_clusters(seed, six_run.store.bounds, six_run.centers, keep=["oid"]).first()
    assert predicted["cluster"] == stored
    raw = C.predict_clusters(seed, six_run.store.bounds, six_run.centers, keep=["oid"], scale=False).first()
    assert raw["cluster"] != stored


def test_invalid_vectors_are_quarantined(spark):
    rows = SIX + [("short.mp3", [1, 2]), ("long.mp3", [1, 2, 3, 4]), ("empty.mp3", []),
                  ("nullarr.mp3", None), ("nan.mp3", [float("nan"), 1, 2]),
                  ("inf.mp3", [float("inf"), 1, 2]), ("nullelem.mp3", [None, 1, 2])]
    run = PC.run_clustering(spark, docs_frame(spark, rows), PC.run_folder(spark, "test-dirty"), dim=3, k=2)
    clustered = {r["filename"] for r in run.assignments(spark).collect()}
    assert clustered == {n for n, _ in SIX}
    reasons = {r["filename"]: r["reason"] for r in spark.read.parquet(f"{run.folder}/quarantine").collect()}
    assert reasons == {"short.mp3": "wrong_length", "long.mp3": "wrong_length", "empty.mp3": "wrong_length",
                       "nullarr.mp3": "no_features", "nan.mp3": "not_finite", "inf.mp3": "not_finite",
                       "nullelem.mp3": "null_element"}


def test_no_valid_vector_fails_clearly(spark):
    docs = docs_frame(spark, [("x.mp3", [1, 2]), ("y.mp3", None)])
    with pytest.raises(ValueError, match="no feature vector"):
        PC.run_clustering(spark, docs, PC.run_folder(spark, "test-empty"), dim=3, k=2)


def test_identical_vectors_scale_to_half_and_have_no_silhouette(spark):
    docs = docs_frame(spark, [(f"{i}.mp3", [3, 3, 3]) for i in range(4)])
    run = PC.run_clustering(spark, docs, PC.run_folder(spark, "test-same"), dim=3, k=2)
    assert all(v == 0.5 for r in run.store.scaled(spark).collect() for v in r["scaled"])
    assert run.silhouette is None


# ---------------------------------------------------------------- laws on the given tables


@pytest.fixture(scope="module")
def table_run(spark, sf001):
    run = PC.clustering(spark, sf001)
    scaled = {r["oid"]: np.array(r["scaled"]) for r in run.store.scaled(spark).collect()}
    assigned = {r["oid"]: r["cluster"] for r in run.assignments(spark).collect()}
    return run, scaled, assigned


def test_clustering_is_a_kmeans_fixed_point(table_run):
    run, scaled, assigned = table_run
    assert set(scaled) == set(assigned)
    clusters = sorted(set(assigned.values()))
    assert len(clusters) <= 5
    means = {c: np.mean([scaled[o] for o in scaled if assigned[o] == c], axis=0) for c in clusters}
    for c in clusters:
        assert np.allclose(means[c], run.centers[c], atol=1e-9)
    for oid, x in scaled.items():
        d = {c: float(((x - m) ** 2).sum()) for c, m in means.items()}
        assert d[assigned[oid]] <= min(d.values()) * (1 + 1e-6)


def test_silhouette_matches_pairwise_definition(spark, table_run, sf001):
    _, scaled, assigned = table_run
    oids = sorted(scaled)
    x = np.array([scaled[o] for o in oids])
    lab = np.array([assigned[o] for o in oids])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = np.zeros(len(oids))
    for i in range(len(oids)):
        own = (lab == lab[i])
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b)
    got = {r["cluster"]: r["silhouette"] for r in PC.silhouette_score(spark, sf001).collect()}
    assert got[None] == pytest.approx(s.mean(), rel=1e-9)
    for c in set(lab):
        assert got[c] == pytest.approx(s[lab == c].mean(), rel=1e-9, abs=1e-12)


def test_fixed_init_kmeans_matches_brute_force(spark, table_run, sf001):
    _, scaled, _ = table_run
    oids = sorted(scaled)
    x = np.array([scaled[o] for o in oids])
    centers = x[:5].copy()
    prev = None
    for _ in range(20):
        lab = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
        if prev is not None and np.array_equal(lab, prev):
            break
        prev = lab
        for c in range(5):
            if (lab == c).any():
                centers[c] = x[lab == c].mean(0)
    lab = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
    got = {r["oid"]: r["cluster"] for r in PC.kmeans_fixed_init(spark, sf001).collect()}
    assert got == {o: int(c) for o, c in zip(oids, lab)}


def test_predicted_cluster_equals_stored_assignment(spark, sf001):
    run = PC.clustering(spark, sf001)
    stored = {r["oid"]: r["cluster"] for r in run.assignments(spark).collect()}
    rows = PC.predict_cluster(spark, sf001).collect()
    assert rows
    assert all(stored[r["oid"]] == r["cluster"] for r in rows)


def test_kmeans_fit_sizes_match_assignment(spark, sf001):
    centers = PC.kmeans_fit(spark, sf001).collect()
    sizes = {r["cluster"]: r["n_documents"] for r in PC.cluster_sizes(spark, sf001).collect()}
    assert {r["cluster"]: r["size"] for r in centers} == sizes


def test_k_sweep_costs_stay_below_one_cluster(spark, table_run, sf001):
    _, scaled, _ = table_run
    x = np.array(list(scaled.values()))
    single = float(((x - x.mean(0)) ** 2).sum())
    rows = PC.kmeans_k_sweep(spark, sf001, ks=(2, 3, 5)).collect()
    assert [r["k"] for r in sorted(rows)] == [2, 3, 5]
    for r in rows:
        assert 0 <= r["cost"] <= single * (1 + 1e-9)
        assert -1 <= r["silhouette"] <= 1


def test_empty_cluster_is_refilled(spark):
    """A start whose third centre attracts no point still ends with three clusters."""
    rows = [(f"{i:024x}", [float(v), 0.0], i) for i, v in enumerate([0, 0.1, 0.2, 5, 5.1, 5.2, 10, 10.1])]
    pts = spark.createDataFrame(rows, "oid string, scaled array<double>, _key long")
    start = np.array([[0.1, 0.0], [7.0, 0.0], [100.0, 0.0]])
    res = C.lloyd_no_empty(pts, start)
    assert len(res.stats.clusters) == 3
    assert sorted(res.sizes.values()) == [2, 3, 3]


def test_wide_planted_clusters_are_recovered(spark):
    """400 made-up rows of 25,822 values, row i drawn around i % 5: five groups of 80."""
    import pandas as pd

    rows = [np.random.default_rng(i).normal(i % 5, 1.0, 25822) for i in range(400)]
    pdf = pd.DataFrame({
        "_id": [{"oid": f"{i:024x}"} for i in range(400)],
        "filename": [f"{i:06d}.mp3" for i in range(400)],
        "audio_file": [None] * 400,
        "features": rows,
        "genre": [None] * 400,
        "extracted_at": pd.to_datetime(["2024-01-01"] * 400),
    })
    docs = spark.createDataFrame(pdf, DOC_SCHEMA).repartition(4)
    run = PC.run_clustering(spark, docs, PC.run_folder(spark, "test-wide"), k=5)
    groups = {}
    for r in run.assignments(spark).collect():
        groups.setdefault(r["cluster"], set()).add(int(r["filename"][:6]) % 5)
    assert sorted(run.sizes.values()) == [80] * 5
    assert all(len(g) == 1 for g in groups.values())


def test_distances_need_little_memory_beside_the_batch():
    points, centers = np.random.default_rng(2).random((400, 20_000)), np.zeros((2, 20_000))
    tracemalloc.start()
    found = squared_distances(points, centers)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < points.nbytes / 4
    assert found == pytest.approx(np.repeat((points**2).sum(axis=1)[:, None], 2, axis=1))


def test_wide_vectors_are_worked_on_in_small_parts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), matrix_to_list_array(np.random.default_rng(1).random((300, 20_000)))], names=["id", "v"])
    parts = list(portions([batch, batch.slice(0, 0)]))
    assert max(p.nbytes for p in parts) <= PORTION_BYTES
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])


def test_prediction_scales_and_assigns_in_one_python_step(spark):
    """Each further step would hold batches of wide vectors in a worker of its own."""
    points = spark.createDataFrame([(0, [1.0, 7.0]), (1, [3.0, 7.0]), (2, [6.0, 9.0])], "id int, features array<double>")
    found = C.predict_clusters(points, C.Bounds(np.array([1.0, 7.0]), np.array([5.0, 7.0])), np.array([[0.0, 0.5], [1.0, 0.5]]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert [tuple(r) for r in found.orderBy("id").collect()] == [(0, 0, 0.0), (1, 0, 0.25), (2, 1, 0.0625)]
