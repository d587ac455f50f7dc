import os

import pytest

from haulpay.operators.hot_keys import HOT_KEY_ROWS_SETTING
from haulpay.session import build_session
from haulpay.standard_rules import build_standard_rules
from tests import awkward_data
from tests.builders import settings, table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that it never affects local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with many nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=7)
    )


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["whole", "in_pieces"])
def either_layout(request, spark):
    """Run a test with the default hot-key threshold, then with one that makes most keys hot."""
    hot_key_conf = {HOT_KEY_ROWS_SETTING: "3"} if request.param == "in_pieces" else {}
    with settings(spark, hot_key_conf):
        yield


@pytest.fixture(scope="session")
def rules(spark):
    """Build the standard fleet and rate rules, with a distance bonus for two synthetic drivers."""
    entitlements = [
        {"entry_id": 1, "driver": "Driver A", "amount": 1500.0},
        {"entry_id": 2, "driver": "Driver B", "amount": 300.0},
    ]
    return build_standard_rules(spark, table(spark, "entitlements", entitlements))
