import os
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pyarrow.parquet as pq
import pytest

from aerograph.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="aerograph-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    candidate = os.path.join(data_root(), "odd")
    return candidate if os.path.isdir(candidate) else odd


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def message_tuples(data_dir: str):
    return [(r["partition"], r["offset"], r["timestamp"], r["value"]) for r in table_rows(data_dir, "messages")]


def utc_rows(rows, fields):
    """Spark rows as tuples of the given fields, times made UTC-aware."""
    from tests.brute import utc
    import datetime as dt

    out = []
    for r in rows:
        out.append(tuple(utc(r[f]) if isinstance(r[f], dt.datetime) else r[f] for f in fields))
    return out


@pytest.fixture(scope="session", params=["small", "odd"])
def any_dir(request, small_dir, odd_dir) -> str:
    return small_dir if request.param == "small" else odd_dir
