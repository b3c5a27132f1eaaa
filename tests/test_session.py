"""Where jobs store their outputs when executors run on other machines."""

import pytest

from pulsekit import session
from pulsekit.plans import  feed


@pytest.fixture
def cluster(spark, monkeypatch, tmp_path):
    """The session as a cluster's would be: no warehouse setting, and a shared checkpoint folder."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    monkeypatch.setattr(session, "_named_checkpoint_dir", lambda _: str(tmp_path))
    return spark


def test_a_warehouse_of_any_name_is_used(cluster, monkeypatch):
    monkeypatch.setattr(type(cluster.conf), "get", lambda *_: "file:/shared/spark-warehouse")
    assert session.output_dir(cluster, "a") == "file:/shared/spark-warehouse/pulsekit/a"


def test_a_cluster_without_shared_folders_is_refused(cluster, monkeypatch):
    monkeypatch.setattr(session, "_named_checkpoint_dir", lambda _: None)
    with pytest.raises(ValueError, match="share"):
        session.output_dir(cluster, "a")
