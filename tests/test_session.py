"""Scratch folders come from the session's shared checkpoint setting."""

from __future__ import annotations

from fleetlake.session import checkpoint_root, new_database_name, scratch_path


def test_scratch_paths_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root and checkpoint_root(spark) == root.rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a.startswith(root.rstrip("/") + "/fleetlake/job-") and a != b
    assert new_database_name() != new_database_name()


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    # A stand-in session with no checkpoint setting, for the guard only.
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_cluster_without_a_shared_folder_is_refused():
    import pytest
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
    local = _Session("local[2]")
    root = checkpoint_root(local)
    assert root and local.sparkContext.dir == root
