"""Versioned output directories with atomic commits.

Each write attempt uses its own directory and creates a commit marker last. Readers use the latest committed
directory, so a rerun replaces the output atomically and a failed run leaves the previous version visible.
Nothing is overwritten or deleted; retention of old versions is left to the storage owner.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cograph.sources.folders import list_child_names, create_marker, exists

_COMMIT_MARKER = "_COMPLETE"
_COMMIT_DIR_PATTERN = re.compile(r"(?P<version>[0-9]+)-(?P<kind>[a-z]+)-[0-9a-f]+")


@dataclass(frozen=True, order=True)
class Commit:
    """A committed output directory."""

    version: int
    kind: str
    path: str


class CommitLog:
    """The log of commits under a directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits in descending version order."""
        matches = filter(
            None,
            map(
                _COMMIT_DIR_PATTERN.fullmatch,
                list_child_names(self._spark, self._folder),
            ),
        )
        attempts = [
            Commit(int(match["version"]), match["kind"], f"{self._folder}/{match[0]}")
            for match in matches
        ]
        return (
            commit
            for commit in sorted(attempts, reverse=True)
            if exists(self._spark, f"{commit.path}/{_COMMIT_MARKER}")
        )

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or ``None`` if there are no commits."""
        return next(self.newest_first(), None)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return latest.version if (latest := self.latest()) else 0

    @contextmanager
    def writing(self, kind: str, version: int | None = None) -> Iterator[str]:
        """Yield a new output path and commit it if the block succeeds; ``version`` defaults to the next one."""
        version = self.version() + 1 if version is None else version
        path = f"{self._folder}/{version:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield path
        create_marker(self._spark, f"{path}/{_COMMIT_MARKER}")
