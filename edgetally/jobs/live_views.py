"""Auto-refreshing report views over a stored archive, for sessions that stay open across loads."""

import logging
import threading
from datetime import datetime
from typing import Any, Self

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from edgetally.functions.categories import DEFAULT_RULES
from edgetally.jobs.views import publish_views, run_sql
from edgetally.operators.rules import Rules
from edgetally.sources.archive import read_archive
from edgetally.sources.files import Folder
from edgetally.sources.table import Table
from edgetally.sources.versions import PUBLISH_LISTENERS

logger = logging.getLogger(__name__)


class LiveViews:
    """Registers the archive at ``location`` and its views in a session, and refreshes them until closed.

    Queries in the session see loads from this process immediately, and loads from other processes within
    ``poll_seconds``. Queries run through ``sql`` see both immediately. Files are listed only when the archive changes,
    not on every query. The reference time is each query's execution time unless fixed by ``as_of`` or ``set_clock``.

    Raises ``NotPublishedError`` if the archive is missing. A session can track only one archive at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        as_of: datetime | None = None,
        rules: Rules = DEFAULT_RULES,
        poll_seconds: float = 2,
    ):
        self._spark = spark
        self._location = Folder(spark, location).uri
        self._as_of = as_of
        self._rules = rules
        self._lock = threading.Lock()
        self._closed = threading.Event()
        self._archive = Table.open(spark, self._location)
        self._facts = self._archive.scan()
        self.names = self._publish()
        PUBLISH_LISTENERS.append(self._notice)
        threading.Thread(
            target=self._poll,
            args=(poll_seconds,),
            name="edgetally-live-views",
            daemon=True,
        ).start()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Stop refreshing. The views remain registered in their current state."""
        if not self._closed.is_set():
            self._closed.set()
            PUBLISH_LISTENERS.remove(self._notice)

    def set_clock(self, as_of: datetime | None) -> None:
        with self._lock:
            self._as_of = as_of
            self._publish()

    def sql(
        self,
        query: str,
        parameters: dict[str, Any] | None = None,
        window: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Run SQL over the views. A half-open ``window`` restricts both the results and the scan to that time range."""
        with self._lock:
            self._catch_up()
            if window is None:
                return self._spark.sql(query, parameters)
            try:
                facts = read_archive(self._spark, self._location, window)
                return run_sql(facts, query, self._as_of, parameters, self._rules)
            finally:
                self._publish()

    def _publish(self) -> list[str]:
        return publish_views(self._facts, self._as_of, self._rules)

    def _catch_up(self) -> None:
        if not self._archive.is_current():
            latest_archive = Table.open(self._spark, self._location)
            self._facts = latest_archive.scan()
            self._publish()
            self._archive = latest_archive

    def _notice(self, location: str) -> None:
        """Refresh stale views. Errors must not fail the notifying load or stop the polling loop, which will retry."""
        if location == self._location:
            try:
                with self._lock:
                    self._catch_up()
            except (OSError, Py4JError, PySparkException) as error:
                logger.warning(
                    "the views of %s could not be brought up to date: %s",
                    location,
                    error,
                )

    def _poll(self, poll_seconds: float) -> None:
        while not self._closed.wait(poll_seconds):
            self._notice(self._location)
