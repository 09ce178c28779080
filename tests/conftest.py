import os
import tempfile

import pytest

from tablewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tablewise-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _order(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def rows(df):
    """The rows of ``df`` as tuples in a fixed order, nulls last in each column."""
    return sorted((tuple(r) for r in df.collect()), key=_order)
