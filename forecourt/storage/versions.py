"""Atomic output replacement using versioned folders.

Overwriting a folder deletes the old output before the new one exists, so a failed run loses both.
Instead, each run writes to a new numbered folder and commits it with a marker file::

    fleet_by_dealer_2021-10-04/
        v000001/_SUPERSEDED    replaced, whether or not it was committed
        v000002/_SUCCESS       current
        v000003/               uncommitted output of a failed run; invisible to readers

Assumes a single writer. Versions from earlier runs remain until a retention policy deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.storage.files import Folder, Path, join_path

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_MARKER = "_SUPERSEDED"

_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d{6,})(-(?P<label>.+))?")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    name: str
    path: str


class VersionedFolder:
    """A folder of numbered versions, of which the latest committed one is current."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own: dict[int, str] = {}

    def finished(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in self._all()
            if self._folder.has(version.name, SUCCESS_MARKER)
        )

    def is_published(self) -> bool:
        return any(self.finished())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.finished():
            return version.path
        raise FileNotFoundError(f"Nothing has been published in {self._folder.path}")

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[str]:
        """Yield an unused path and commit it as the current version if the block succeeds."""
        number = max((version.number for version in self._all()), default=0) + 1
        name = f"v{number:06d}" + (f"-{label}" if label else "")
        yield join_path(self._folder.path, name)
        self._folder.touch(name, SUCCESS_MARKER)
        self._own[number] = name

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a :meth:`new_version` path and mark all earlier versions superseded on success."""
        previous_versions = self._all()
        with self.new_version() as path:
            yield path
        self._mark_superseded(previous_versions)

    def retire_all_but(self, retained: Collection[str]) -> None:
        """Delete this instance's versions not in ``retained``; mark other runs' as superseded."""
        for number in [
            number for number, name in self._own.items() if name not in retained
        ]:
            self._folder.remove(self._own.pop(number))
        self._mark_superseded(
            [version for version in self._all() if version.name not in retained]
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet, superseding earlier versions, and return the written table."""
        with self.replacement() as path:
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the most recently published table."""
        return self._spark.read.parquet(self.current())

    def _mark_superseded(self, versions: Collection[Version]) -> None:
        for version in versions:
            self._folder.touch(version.name, SUPERSEDED_MARKER)

    def _all(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        )
        versions = (
            Version(
                int(m["number"]),
                m["label"] or "",
                m[0],
                join_path(self._folder.path, m[0]),
            )
            for m in matches
        )
        return sorted(versions, reverse=True)
