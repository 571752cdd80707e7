"""Where jobs put their intermediate tables: the shared checkpoint folder, never a local one on a cluster."""

import os

import pytest

from trialframe.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf=None, checkpoint=None):
        self.master = master
        self.conf = _Conf(conf or {})
        self.checkpoint = checkpoint

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_configured_folder_wins():
    ctx = _Context("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert shared_dir(_Session(ctx)) == "hdfs://shared/ckpt"


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(ValueError):
        shared_dir(_Session(_Context("spark://head:7077")))


def test_local_session_without_folder_gets_one_and_keeps_it():
    ctx = _Context("local[2]")
    first = shared_dir(_Session(ctx))
    assert os.path.isdir(first)
    assert shared_dir(_Session(ctx)) == first
