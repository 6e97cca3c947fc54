import os

import pytest

from wardstat.schemas import SOURCE_DDL, struct
from wardstat.session import ROOT_CONF, local_session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("4", shuffle_partitions=8, app="wardstat-tests")
    session.conf.set(ROOT_CONF, str(tmp_path_factory.mktemp("wardstat-root")))
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session.sparkContext.setCheckpointDir(str(ckpt))
    return session


@pytest.fixture()
def root(spark, tmp_path):
    """A fresh target store for one test."""
    previous = spark.conf.get(ROOT_CONF)
    spark.conf.set(ROOT_CONF, str(tmp_path / "store"))
    yield str(tmp_path / "store")
    spark.conf.set(ROOT_CONF, previous)


def make(spark, table, rows):
    """A source-table frame from dicts; columns not given are NULL."""
    schema = struct(SOURCE_DDL[table])
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
