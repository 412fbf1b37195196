"""Where jobs keep what they write, and how later jobs find it again.

Jobs write their tables below the shared checkpoint folder, in a folder of
their own per run, and downstream steps read those tables back instead of
recomputing their lineage. A job that several queries depend on (the track
clustering, the rating model) runs once for its parameters and the present
state of its input files; later callers get the stored outputs, and a changed
table leads to a new run.

Within a process this always holds. To share fits between processes, set
``spark.cadenza.modelDir`` to a lasting folder: fits are written there and
found again by any later session.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_folder

MODEL_DIR = "spark.cadenza.modelDir"

_locks: defaultdict[tuple, threading.RLock] = defaultdict(threading.RLock)
_found: dict[tuple, Any] = {}


def input_state(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files below ``path``: it changes when one is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))


def once(spark: SparkSession, label: str, tables: list[str], parameters: list,
         build: Callable[[str], Any], load: Callable[[SparkSession, str], Any]) -> Any:
    """The result of ``build(folder)`` for these parameters and the files now in ``tables``.

    ``load`` restores it from the folder that an earlier process wrote.
    """
    state = json.dumps([label, parameters, tables, [input_state(spark, t) for t in tables]])
    key = (spark.sparkContext.applicationId, hashlib.md5(state.encode()).hexdigest())
    with _locks[key]:
        if key not in _found:
            _found[key] = _load_or_build(spark, label, key[1], build, load)
        return _found[key]


def _load_or_build(spark, label, mark, build, load):
    shared = spark.conf.get(MODEL_DIR, None)
    if not shared:
        return build(run_folder(spark, label))
    entry = f"{shared}/index/{label}-{mark}"
    try:
        return load(spark, spark.read.text(entry).first()[0])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    folder = f"{shared}/{label}-{uuid.uuid4().hex[:12]}"
    result = build(folder)
    if result is not None:
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("ignore").text(entry)
    return result


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's outputs below the shared checkpoint folder."""
    return new_run_folder(spark, label)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Jobs write into folders of their own run, so an existing ``path`` is an
    error rather than something to replace.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_concurrently(*steps: Callable[[], Any], workers: int = 4) -> list[Any]:
    """Run independent steps (each submits its own Spark jobs) from driver threads.

    Small jobs leave most executors idle; submitting independent ones
    together lets the scheduler overlap them. Results come back in order and
    the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
