"""Where jobs keep their intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest


def session(**settings: str) -> SimpleNamespace:
    """What a session says of its settings, with no checkpoint folder set on its context."""
    unset = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(_jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: unset)))
    named = {k.replace("_", "."): v for k, v in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: named.get(key, default)), sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    from colshare.session import shared_root

    local = {"spark_sql_warehouse_dir": "file:/home/me/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session(spark_master="yarn", **local))
    assert shared_root(session(spark_master="local[4]", **local)) == "file:/home/me/spark-warehouse"


def test_the_checkpoint_folder_comes_first():
    from colshare.session import shared_root

    both = {"spark_checkpoint_dir": "hdfs://store/work/", "spark_sql_warehouse_dir": "hdfs://store/tables"}
    assert shared_root(session(spark_master="yarn", **both)) == "hdfs://store/work"
    assert shared_root(session(spark_master="yarn", spark_sql_warehouse_dir="hdfs://store/tables")) == "hdfs://store/tables"
