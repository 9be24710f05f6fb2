"""Tests that scratch data uses storage shared by all executors and that concurrent steps all run to completion."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from shelfcast.session import run_concurrently, get_shared_dir
from shelfcast.sources.namespaces import Namespace


def test_scratch_tables_and_checkpoints_use_configured_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark) == configured_dir
    for location in (
        Namespace.scratch(spark, "test").folder.path,
        spark.sparkContext.getCheckpointDir(),
    ):
        assert Path(urlsplit(location).path).parent == Path(configured_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
