import os

import pytest

from tests import awkward
from tests.rows import write_folder
from tests.settings import LARGE_DATA_CONF
from vatloom.session import build_session, override_conf

# On tables this small, fully optimising the generated code costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(shared_folder),
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with override_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_audit_file()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Return a data folder in which every table except the company header is empty."""
    return write_folder(tmp_path_factory.mktemp("empty"))
