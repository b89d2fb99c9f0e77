import os
from pathlib import Path

import pytest

from stayframe.models.rentals import Rentals
from stayframe.models.warehouse import Warehouse
from stayframe.session import local_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to catch unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path to sample feeds with a few hundred listings, enough to evaluate a model."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return datasets.write_feeds(
        tmp_path_factory.mktemp("worked"), **datasets.make_example_feeds()
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return datasets.write_feeds(
        tmp_path_factory.mktemp("messy"), **datasets.make_messy_feeds()
    )


@pytest.fixture
def worked(spark, worked_dir) -> Rentals:
    return Rentals.from_folder(spark, worked_dir)


@pytest.fixture
def messy(spark, messy_dir) -> Rentals:
    return Rentals.from_folder(spark, messy_dir)


@pytest.fixture
def rentals_of(spark, tmp_path_factory):
    """Return a factory that builds ``Rentals`` from the given rows for each feed."""

    def make_rentals(**feeds) -> Rentals:
        data_dir = datasets.write_feeds(tmp_path_factory.mktemp("feeds"), **feeds)
        return Rentals.from_folder(spark, data_dir)

    return make_rentals


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
