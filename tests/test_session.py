"""The shared work folder rules, on stand-in session objects."""

import pytest

from tessera import session as S


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None, conf=None):
        self.master = master
        self.current = current
        self.conf = conf or {}

    def getCheckpointDir(self):
        return self.current

    def getConf(self):
        return _Conf(self.conf)

    def setCheckpointDir(self, path):
        self.current = f"{path}/app-1234"


class _Session:
    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = _Conf(conf or {})


def test_uses_the_folder_already_set_on_the_context():
    spark = _Session(_Context("spark://cluster:7077", current="hdfs://nn/ckpt/app-1"))
    assert S.checkpoint_root(spark) == "hdfs://nn/ckpt"


def test_uses_the_configured_folder():
    spark = _Session(_Context("yarn"), conf={S.CHECKPOINT_CONF: "s3a://bucket/ckpt"})
    assert S.checkpoint_root(spark) == "s3a://bucket/ckpt"
    assert spark.sparkContext.getCheckpointDir() == "s3a://bucket/ckpt/app-1234"


def test_a_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        S.checkpoint_root(_Session(_Context("yarn")))


def test_local_mode_gets_a_temporary_folder_and_work_dirs_are_new():
    spark = _Session(_Context("local[2]"))
    root = S.checkpoint_root(spark)
    a, b = S.new_work_dir(spark, "x"), S.new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
