"""Atomic commits: write data to a new directory, then reference it from a small, numbered version file.

An in-place overwrite deletes before it writes, so a failure in between loses data and readers can see a partial
update. Here the latest version file alone defines the current state. A job that fails before publishing has no
visible effect, and readers keep the snapshot they started with.
"""

import uuid
from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from edgetally.sources.files import Folder

PUBLISH_LISTENERS: list[Callable[[str], None]] = []
"""Callbacks invoked with the fully qualified location whenever this process publishes a version."""

_VERSION_HINT_FILE = "newest"
_MIN_VERSIONS_FOR_HINT = 16


class NotPublishedError(FileNotFoundError):
    """No version has been published at the location."""


class ConcurrentWrite(RuntimeError):
    """Another job published first. Rerun this job to apply its changes on top of the new version."""


class Versions:
    """The version log of a location. ``current`` is the latest version when opened, or the last this log published."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self.data = Folder(spark, f"{location}/data")
        self._files = Folder(spark, f"{location}/versions")
        self.number = self._hinted_number()
        if not self.is_newest():
            self.number = _parse_version_number(
                self._files.find_last("*.json") or _format_version_filename(0)
            )
        self._current = (
            self._files.read_json(_format_version_filename(self.number))
            if self.number
            else None
        )

    @property
    def current(self) -> dict[str, Any]:
        if self._current is None:
            raise NotPublishedError(f"nothing has been published at {self.location}")
        return self._current

    def is_newest(self) -> bool:
        """Check if this is the latest version with two lookups and no listing. Only superseded version files expire."""
        return self._files.has(
            _format_version_filename(self.number)
        ) and not self._files.has(_format_version_filename(self.number + 1))

    def superseded_files(self) -> list[str]:
        """Return the version files older than the current one, which readers no longer need."""
        return [
            self._files / name
            for name in self._files.find("*.json")
            if _parse_version_number(name) < self.number
        ]

    def new_write(self) -> str:
        """Return a unique directory name in ``data``. The ``key=value`` form lets one scan read multiple writes."""
        return f"write=v{self.number + 1}-{uuid.uuid4().hex[:12]}"

    def publish(self, content: dict[str, Any]) -> None:
        try:
            self._files.create_json(_format_version_filename(self.number + 1), content)
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self.location} changed while this job was running"
            ) from error
        self.number += 1
        self._current = content
        if self.number >= _MIN_VERSIONS_FOR_HINT:
            self._files.overwrite_json(_VERSION_HINT_FILE, self.number)
        for listener in list(PUBLISH_LISTENERS):
            listener(self._files.uri.rpartition("/")[0])

    def _hinted_number(self) -> int:
        """Read the version hint to avoid listing a long history. A stale or partly written hint only forces a listing."""
        try:
            return (
                self._files.read_json(_VERSION_HINT_FILE)
                if self._files.has(_VERSION_HINT_FILE)
                else 0
            )
        except (ValueError, Py4JJavaError):
            return 0


def _format_version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_version_number(file_name: str) -> int:
    return int(file_name.removesuffix(".json"))
