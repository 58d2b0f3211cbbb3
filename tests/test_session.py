"""Verify that jobs respect the configuration of the provided Spark session."""

from types import SimpleNamespace

import pytest

from fundtally.errors import ReconciliationError
from fundtally.session import (
    JOB_SETTINGS,
    apply_job_settings,
    new_scratch_dir,
    shared_checkpoint_dir,
)


def test_job_settings_apply_only_to_unset_keys(spark):
    session = spark.newSession()
    overridden_key, *other_keys = JOB_SETTINGS
    session.conf.set(overridden_key, "false")
    apply_job_settings(session)
    assert (
        session.conf.get(overridden_key),
        session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("false", "4")
    assert all(session.conf.get(key, None) for key in other_keys)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (new_scratch_dir(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.removeprefix("file:").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ReconciliationError, match="spark.checkpoint.dir"):
        shared_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
