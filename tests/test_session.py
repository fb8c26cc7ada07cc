"""Session settings: what was submitted is kept, and a cluster needs a shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from loglens import session


def test_submitted_master_and_partitions_are_kept(monkeypatch):
    asked = {}

    class Builder:
        def appName(self, name):
            return self

        def master(self, value):
            asked["master"] = value
            return self

        def config(self, key, value):
            asked[key] = value
            return self

        def getOrCreate(self):
            return asked

    monkeypatch.setattr(SparkSession, "builder", Builder())
    assert not {"master", "spark.sql.shuffle.partitions"} & set(session.build_session())
    assert session.build_session("local[2]", shuffle_partitions=3)["spark.sql.shuffle.partitions"] == "3"


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    spark = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(spark)
