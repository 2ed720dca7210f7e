"""Tests for the shared checkpoint directory and concurrent job execution."""

import threading
from types import SimpleNamespace

import pytest

from tillwatch.session import checkpoint_dataframe, get_shared_dir, run_concurrently
from tillwatch.sources.files import Folder
from tillwatch.sources.scratch import allocate_temp_dir


def make_fake_session(master, **conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn")[0])


def test_local_session_uses_default_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session("local[2]")
    assert [get_shared_dir(session)] == checkpoint_dirs


def test_temp_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = allocate_temp_dir(spark)
    second_dir = allocate_temp_dir(spark)
    assert first_dir != second_dir
    assert Folder(spark, get_shared_dir(spark)).contains(Folder(spark, first_dir))


def test_checkpointed_dataframe_is_computed_once(spark):
    df = checkpoint_dataframe(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert df.collect() == df.collect()


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)
    context = spark.sparkContext

    def job():
        barrier.wait()
        return context.getLocalProperty("team")

    context.setLocalProperty("team", "payments")
    assert run_concurrently(spark, job, job) == ["payments", "payments"]


def test_failed_job_raises_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
