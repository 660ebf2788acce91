"""Where jobs keep their checkpoints and staged data."""

from __future__ import annotations

import pytest

from streamlens.session import local_file_path, work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = f"file:{path}/x"


class _Session:
    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_work_root_reads_the_setting():
    assert work_root(_Session("yarn", "hdfs://nn/shared/ck/")) == "hdfs://nn/shared/ck"


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_Session("yarn"))


def test_local_session_without_setting_gets_a_folder():
    root = work_root(_Session("local[2]"))
    assert root.startswith("file:/")


def test_local_file_path():
    assert local_file_path("file:/tmp/a") == "/tmp/a"
    assert local_file_path("file:///tmp/a") == "/tmp/a"
    assert local_file_path("/tmp/a") == "/tmp/a"
    assert local_file_path("hdfs://nn/a") == "hdfs://nn/a"
