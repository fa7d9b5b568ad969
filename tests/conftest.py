import os
from pathlib import Path

import pytest

from daybook.session import build_local_session
from daybook.sources.exports import Export
from daybook.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(cores=8, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def sample_folder(scale_factor):
    """Return the directory of the sample export with the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def exports(spark, tmp_path_factory):
    """Lazily load exports by name: three scale factors, ``awkward`` (edge cases) and ``empty``."""

    class ExportCache(dict):
        def __missing__(self, name):
            if name in ("awkward", "empty"):
                tables = generate_edge_case_tables(seed=1) if name == "awkward" else {}
                folder = write_export(tmp_path_factory.mktemp(name), **tables)
            else:
                folder = sample_folder(name)
            return self.setdefault(name, Export(spark, str(folder)))

    return ExportCache()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
