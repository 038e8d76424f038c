from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from edgetally.session import build_session
from edgetally.sources.versions import Versions


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = build_session(
        "edgetally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes the next write to a location fail after writing its files but before publishing."""
    locations_to_fail = set()
    original_publish = Versions.publish

    def publish_or_fail(version_log: Versions, content: dict) -> None:
        if version_log.number and version_log.location in locations_to_fail:
            locations_to_fail.remove(version_log.location)
            raise InterruptedError("stopped before publishing")
        original_publish(version_log, content)

    monkeypatch.setattr(Versions, "publish", publish_or_fail)
    return locations_to_fail.add


@pytest.fixture
def location(tmp_path) -> str:
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "stored")
