"""Stored fits: found again by another session, and never used for a changed table."""

from __future__ import annotations

import os
import subprocess
import sys

from cadenza.plans import clustering as PC
from cadenza.plans import workspace as W
from tests.test_clustering import SIX, docs_frame

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
ANSWER = """
import sys
from cadenza.operators import clustering as C
from cadenza.plans import clustering as PC
from cadenza.session import build_session

spark = build_session("local[2]", shuffle_partitions=2)
spark.conf.set("spark.cadenza.modelDir", sys.argv[2])
C.kmeans_best_start = C.fit_scaler = None  # a fit would fail
run = PC.clustering(spark, sys.argv[1], dim=3, k=2)
print("FOUND", run.folder, run.assignments(spark).count(), run.centers.shape, run.store.bounds.dim)
"""


def test_a_second_process_uses_the_stored_clustering(spark, scratch):
    data, models = f"{scratch}/data", f"{scratch}/models"
    docs_frame(spark, SIX).write.parquet(f"{data}/track_features.parquet")
    spark.conf.set(W.MODEL_DIR, models)
    try:
        run = PC.clustering(spark, data, dim=3, k=2)
    finally:
        spark.conf.unset(W.MODEL_DIR)
    out = subprocess.run([sys.executable, "-c", ANSWER, data, models], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert f"FOUND {run.folder} 6 (2, 3) 3" in out.stdout, out.stderr[-2000:]


def test_appended_documents_lead_to_a_new_fit(spark, scratch):
    docs = docs_frame(spark, SIX)
    docs.write.parquet(f"{scratch}/track_features.parquet")
    first = PC.clustering(spark, scratch, dim=3, k=2)
    assert PC.clustering(spark, scratch, dim=3, k=2) is first
    docs.write.mode("append").parquet(f"{scratch}/track_features.parquet")
    assert PC.clustering(spark, scratch, dim=3, k=2).assignments(spark).count() == 12
