"""Tests for shared storage and concurrent jobs."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortkit.ml import blocks
from cohortkit.runtime import workspace
from cohortkit.runtime.concurrency import map_concurrently
from cohortkit.runtime.files import HadoopFileSystem
from cohortkit.runtime.workspace import materialize, shared_root
from tests.support import session_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_session_cleans_up_only_its_own_temp_dir(tmp_path):
    (tmp_path / "other.txt").write_text("not the library's")
    script = (
        "from cohortkit import build_session; from cohortkit.runtime.workspace import materialize\n"
        "print(*materialize(build_session(master='local[1]').range(3)).inputFiles())"
    )
    env_overrides = {
        "TMPDIR": str(tmp_path),
        "SPARK_CONF_DIR": str(tmp_path),
        "PYSPARK_SUBMIT_ARGS": "pyspark-shell",
    }
    subprocess_kwargs = {
        "env": os.environ | env_overrides,
        "cwd": Path(__file__).parents[1],
        "timeout": 120,
    }
    assert str(tmp_path) in subprocess.check_output(
        [sys.executable, "-c", script], text=True, **subprocess_kwargs
    )
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "deep" / "note.json")
    fs.publish_json(path, {"text": "é"})
    with pytest.raises(FileExistsError):
        fs.publish_json(path, {})
    assert fs.read_json(path) == {"text": "é"}
    assert fs.names(str(tmp_path / "deep")) == ["note.json"]


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "audience")
    results = map_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("team")), range(20)
    )
    assert results == [(i, "audience") for i in range(20)]


def test_solver_recovers_from_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 25)
    monkeypatch.setattr(blocks, "_UPDATES_PER_CHECKPOINT", 2)

    def double_and_evict(cached_blocks: blocks.CachedBlocks) -> list[int]:
        totals = []
        for _ in range(5):
            cached_blocks.update(lambda block: 2 * block)
            totals.append(cached_blocks.total(lambda block: block.sum()))
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
        assert any(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))
        return totals

    totals = blocks.run_solver(
        spark.range(100), lambda batch: batch["id"].to_numpy(), double_and_evict
    )
    assert totals == [4_950 * 2**iteration for iteration in range(1, 6)]


@pytest.mark.parametrize(("n_passes", "n_collections"), [(3, 0), (20, 1)])
def test_solver_releases_driver_memory_only_after_many_passes(
    spark, monkeypatch, n_passes, n_collections
):
    release_calls = []
    monkeypatch.setattr(workspace, "release_shuffle_files", release_calls.append)
    monkeypatch.setattr(workspace, "_next_release", 0.0)
    blocks.run_solver(
        spark.range(3),
        lambda _: 1,
        lambda cached_blocks: [cached_blocks.total(int) for _ in range(n_passes)],
    )
    assert len(release_calls) == n_collections


def test_release_driver_memory_is_throttled(monkeypatch):
    clock_ticks = []
    monkeypatch.setattr(
        workspace, "time", SimpleNamespace(monotonic=lambda: len(clock_ticks))
    )
    monkeypatch.setattr(
        workspace, "release_shuffle_files", lambda _: clock_ticks.append("pause")
    )
    monkeypatch.setattr(workspace, "_next_release", 0.0)
    for _ in range(150):
        workspace.release_driver_memory(None)
        clock_ticks.append("work")
    assert clock_ticks.count("pause") == 10


def test_solver_caps_small_tasks_at_core_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 5)
    n_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(4 * n_cores)}):
        n_blocks = blocks.run_solver(
            spark.range(500 * n_cores),
            lambda _: 1,
            lambda cached_blocks: cached_blocks.total(int),
        )
    assert n_blocks == n_cores


def test_ordered_batches_are_merged_into_contiguous_blocks(spark):
    def to_block(batch) -> list[int]:
        return batch["id"].to_pylist()

    def collect_blocks(cached_blocks: blocks.CachedBlocks) -> list[list[int]]:
        return cached_blocks.total(
            lambda block: [block], lambda left, right: left + right
        )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        ordered_blocks = blocks.run_solver(
            spark.range(100).repartition(3), to_block, collect_blocks, order_by=["id"]
        )
    assert ordered_blocks == [list(range(80)), list(range(80, 100))]
