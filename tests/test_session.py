from paysight.session import checkpoint_dir, work_dir


def test_work_dir_prefers_the_checkpoint_folder(spark):
    assert checkpoint_dir(spark) is not None
    assert work_dir(spark) == checkpoint_dir(spark)


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in with only the settings work_dir reads: no checkpoint folder."""

    conf = _Conf({"spark.sql.warehouse.dir": "hdfs://cluster/warehouse/"})
    sparkContext = _Context()


def test_work_dir_falls_back_to_the_warehouse():
    assert checkpoint_dir(_Session()) is None
    assert work_dir(_Session()) == "hdfs://cluster/warehouse/paysight_work"
