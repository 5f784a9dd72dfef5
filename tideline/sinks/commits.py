"""Atomic, idempotent writes to plain Parquet directories.

Each attempt writes to a new directory under ``attempts/`` and commits by renaming it to the next
number under ``commits/``, so failed attempts are never visible and nothing is overwritten.
The latest commit holds everything a writer needs to resume, so the cost per batch does not depend
on the length of the log. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline.runtime.files import NewFolder, SharedPath

Commit = dict[str, Any]

_COMMIT_FILE = "commit.json"
_COMMIT_NUMBER_DIGITS = 8

# Directories of this application's commits that are still the latest, keyed by attempt ID.
_own_commits: dict[str, NewFolder] = {}


class IncompatibleStateError(ValueError):
    """Raised when an output directory was written with different settings."""


class CommitLog:
    """The commit log of an output directory, with commits numbered from 0.

    Attributes:
        size: The number of commits.
        latest: The latest commit record, or an empty dict if there are no commits.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Mapping[str, Any]):
        self._root = SharedPath(spark, folder)
        self._log = self._root / "commits"
        self._settings = json.loads(json.dumps(settings))
        self.size = self._count()
        self.latest: Commit = self.at(self.size - 1) if self.size else {}
        if self.size and self.latest["settings"] != self._settings:
            raise IncompatibleStateError(
                f"{folder} was written with {self.latest['settings']}, not {self._settings}"
            )

    def at(self, number: int) -> Commit:
        return json.loads(
            (self._log / format_commit_folder(number) / _COMMIT_FILE).read_bytes()
        )

    def has(self, batch_id: int | str) -> bool:
        if isinstance(batch_id, str):
            return batch_id in self.latest.get("named_batches", ())
        return any(
            low <= batch_id <= high for low, high in self.latest.get("batch_ranges", ())
        )

    def number_of(self, batch_id: int | str) -> int:
        """Return the commit number for a batch, searching from newest to oldest."""
        return next(
            n for n in reversed(range(self.size)) if self.at(n)["batch_id"] == batch_id
        )

    def new_attempt(self) -> NewFolder:
        return NewFolder(self._root.spark, f"{self._root.path}/attempts/{uuid4().hex}")

    def read(self, folders: Sequence[str], schema: Mapping[str, Any]) -> DataFrame:
        """Read directories under ``commits/`` with a schema saved as ``StructType.jsonValue()``."""
        reader = self._root.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*(f"{self._log.path}/{folder}" for folder in folders))

    def every_commit(self) -> str:
        """Return a glob pattern for ``read`` that matches existing commits but no later ones."""
        upper_bound = format_commit_folder(self.size)
        patterns = (
            f"{upper_bound[:pos]}[0-{int(digit) - 1}]{'?' * (_COMMIT_NUMBER_DIGITS - pos - 1)}"
            for pos, digit in enumerate(upper_bound)
            if digit != "0"
        )
        return "{" + ",".join(patterns) + "}"

    def commit(
        self, batch_id: int | str, attempt: NewFolder | None = None, **metadata: Any
    ) -> None:
        """Atomically publish an attempt's files, storing ``metadata`` in the commit record."""
        record = {
            "batch_id": batch_id,
            "settings": self._settings,
            **self._seen(batch_id),
            **metadata,
        }
        attempt = attempt or self.new_attempt()
        record["attempt"] = attempt.path.rpartition("/")[2]
        attempt.publish(_COMMIT_FILE, json.dumps(record).encode())
        attempt.relocate(self._log.make_folder() / format_commit_folder(self.size))
        _own_commits.pop(self.latest.get("attempt"), None)
        _own_commits[record["attempt"]] = attempt
        self.size, self.latest = self.size + 1, record

    def own_latest(self) -> NewFolder | None:
        """Return the latest commit's directory if any instance in this application created it."""
        commit_dir = _own_commits.get(self.latest.get("attempt"))
        # Compare paths too: a copied output directory has the same attempt IDs as the original.
        return (
            commit_dir
            if commit_dir and commit_dir.path == self._last_commit().path
            else None
        )

    def _last_commit(self) -> SharedPath:
        return self._log / format_commit_folder(self.size - 1)

    def _count(self) -> int:
        """Find the first unused commit number by exponential search, avoiding a directory listing."""

        def is_unused(number: int) -> bool:
            return not (self._log / format_commit_folder(number)).exists()

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_unused
        )

    def _seen(self, batch_id: int | str) -> dict[str, list]:
        """Return the committed IDs plus ``batch_id``. Consecutive streaming IDs form one range."""
        names = self.latest.get("named_batches", [])
        ranges = self.latest.get("batch_ranges", [])
        if isinstance(batch_id, str):
            names = [*names, batch_id]
        elif ranges and ranges[-1][1] == batch_id - 1:
            ranges = [*ranges[:-1], [ranges[-1][0], batch_id]]
        else:
            ranges = [*ranges, [batch_id, batch_id]]
        return {"named_batches": names, "batch_ranges": ranges}


def format_commit_folder(number: int) -> str:
    return f"{number:0{_COMMIT_NUMBER_DIGITS}d}"
