import os
from pathlib import Path

import pytest

from lastknown.operators import nearest, skew, timeline
from lastknown.session import create_session_builder
from lastknown.sources.folders import Folder
from tests import awkward

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # This time zone has a DST transition on 9 March 2025, which exposes time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    assert not session.streams.active


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(sample_data, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), Path(sample_data))


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower the thresholds so that small inputs trigger skew handling for hot sensors and dense locations."""
    monkeypatch.setattr(timeline, "MIN_STRETCH_ROWS", 8)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 4)
    monkeypatch.setattr(nearest, "LEAF_SITES", 4)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample data directory, or the edge-case data directory with skew handling enabled."""
    if request.param == "awkward":
        request.getfixturevalue("everything_is_hot")
    return request.getfixturevalue(f"{request.param}_data")
