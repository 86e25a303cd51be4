"""Where jobs keep their state: the shared checkpoint folder of the session."""

import os

import pytest

from logsieve.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = f"file:{path}/5f0c1e2a-0000-4000-8000-000000000000"


class _Session:
    def __init__(self, conf, context):
        self.conf = _Conf(conf)
        self.sparkContext = context


def test_setting_names_the_folder():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ck/"}, _Context("yarn"))
    assert checkpoint_root(s) == "hdfs://nn/shared/ck"


def test_context_folder_without_setting():
    s = _Session({}, _Context("yarn", "hdfs://nn/shared/ck/5f0c1e2a-0000-4000-8000-000000000000"))
    assert checkpoint_root(s) == "hdfs://nn/shared/ck"


def test_local_session_gets_one_stable_folder():
    s = _Session({}, _Context("local[2]"))
    first = checkpoint_root(s)
    assert os.path.isdir(first)
    assert checkpoint_root(s) == first


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session({}, _Context("yarn")))
