from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tarmac.session import limit_listing_parallelism
from tarmac.workspace import checkpoint_with_metrics, new_run_dir, get_checkpoint_dir


def fake_cluster_session(conf):
    """Return a stub YARN session, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_run_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_run_dir(session, "model").startswith("hdfs:///shared/model-")
    assert new_run_dir(session, "model") != new_run_dir(session, "model")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_cluster_session({}))


def test_checkpoint_uses_shared_dir_and_returns_metrics(spark):
    df, metrics = checkpoint_with_metrics(spark.range(5), total=F.sum("id"))
    assert (df.count(), metrics) == (5, {"total": 10})
    assert (
        urlsplit(get_checkpoint_dir(spark)).path
        in spark.sparkContext.getCheckpointDir()
    )


def test_listing_parallelism_limit_is_temporary_and_respects_session_config(spark):
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with limit_listing_parallelism(spark):
        assert spark.conf.get(config_key, None) is not None
    assert spark.conf.get(config_key, None) is None

    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "3")
    with limit_listing_parallelism(configured_session):
        assert configured_session.conf.get(config_key) == "3"
    assert configured_session.conf.get(config_key) == "3"
