import os

import pytest
from lendscope.session import checkpoint_root, materialise, temporary_tables


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_a_folder_gets_one_and_keeps_it():
    s = _Session("local[4]")
    first = checkpoint_root(s)
    assert first and checkpoint_root(s) == first


def test_cluster_session_without_a_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def _stored(df):
    return [f for f in df.inputFiles() if os.path.exists(f.removeprefix("file://"))]


def test_temporary_tables_go_after_an_error_too(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        inside = materialise(spark.range(5))
        raise ValueError
    assert not _stored(inside)
