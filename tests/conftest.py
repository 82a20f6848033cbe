import os
import time

import pytest

from arenalytics.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

# Timestamps collected from Spark are naive datetimes in the process time
# zone; pin it so they compare as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", app_name="arenalytics-tests", shuffle_partitions=8)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def lake(request):
    """A lake folder with the landed tables: a regular one and one with extra
    NULLs, repeated rows and repeated keys."""
    return f"{DATA_DIR}/{request.param}"


@pytest.fixture(scope="session")
def small_lake():
    return f"{DATA_DIR}/sf0.001"
