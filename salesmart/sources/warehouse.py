"""Versioned Parquet tables with atomic, idempotent writes.

Parquet cannot be updated in place, and overwriting a folder that a job also reads destroys its
data. Every write therefore goes to a new numbered folder and is committed once its ``_SUCCESS``
marker exists. A write may have a label, such as a run or batch id; a second write with the same
label is skipped, which makes restarts safe. Nothing is ever deleted. Each table supports only one
writer at a time.
"""

import functools
import logging
import re
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from salesmart.runtime import get_parquet_options, new_scratch_path
from salesmart.sources import folders

_SUCCESS_MARKER = "_SUCCESS"

log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A completed write, whose kind is ``whole`` for an overwrite or ``more`` for an append."""

    number: int
    kind: str
    label: str
    path: str


class Table:
    """A versioned table consisting of its latest overwrite and all subsequent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = []
        self._schemas = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Results are cached, so later calls only list new ones."""
        commits = self._commits or self._find_commits("*")
        while commits and (
            new_commits := self._find_commits(f"{commits[-1].number + 1:08d}-*")
        ):
            commits = commits + new_commits
        self._commits = commits
        return commits

    def current_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot. Earlier commits only hold history."""
        commits = self.commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "whole"), default=0
        )
        return commits[start:]

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def read(self, commits: list[Commit] | None = None) -> DataFrame:
        """Read the current snapshot or the given commits. Later writes do not affect the result."""
        paths = [commit.path for commit in commits or self.current_commits()]
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = self._schemas.get(paths[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(folders.literal, paths))

    def written_as(self, label: str) -> DataFrame:
        """Read the rows of the commit with this label."""
        return self.read(
            [next(commit for commit in self.commits() if commit.label == label)]
        )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the table.

        A table partitioned with ``partition_by`` can be overwritten but not appended to.
        """
        return self._write(df, "whole", label, partition_by)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` atomically, creating the table if needed, and return the table."""
        return self._write(df, "more", label)

    def create_if_absent(self, df: DataFrame) -> DataFrame:
        """Create the table from ``df`` if it does not exist, and return the table."""
        return self.read() if self.exists() else self.replace(df)

    def obsolete_files(self) -> list[str]:
        """Return glob patterns for the removable data files of superseded and failed writes.

        Their folders and markers must be kept, since they record which labels have been committed.
        """
        all_paths = {
            f"{self.path}/{name}" for name in folders.list_names(self.spark, self.path)
        }
        obsolete_paths = all_paths - {commit.path for commit in self.current_commits()}
        return [
            f"{folders.literal(path)}/{folders.DATA_FILE_GLOB}"
            for path in sorted(obsolete_paths)
        ]

    def _find_commits(self, pattern: str) -> list[Commit]:
        commits = []
        marker_glob = f"{folders.literal(self.path)}/{pattern}/{_SUCCESS_MARKER}"
        for marker in folders.find_files(self.spark, marker_glob):
            number, kind, _, label = marker.folder.split("-", 3)
            commits.append(
                Commit(
                    int(number), kind, unquote(label), f"{self.path}/{marker.folder}"
                )
            )
        return sorted(commits)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if label and self.has(label):
            log.info("Skipping %s, which already has %s", self.path, label)
            return self.read()

        commit_number = max((commit.number for commit in self.commits()), default=0) + 1
        attempt_id = uuid.uuid4().hex[:8]
        path = f"{self.path}/{commit_number:08d}-{kind}-{attempt_id}-{quote(label or '', safe='')}"
        writer = df.write.options(**get_parquet_options(df)).partitionBy(*partition_by)
        start_time = time.monotonic()
        writer.parquet(path)
        # The cluster may be configured not to write success markers.
        folders.touch(self.spark, f"{path}/{_SUCCESS_MARKER}")
        log.info("Wrote %s in %.1f s", path, time.monotonic() - start_time)
        self._schemas[path] = df.schema
        return self.read()


class Warehouse:
    """A folder of tables accessed by name. The folder defaults to the cluster's scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")
        self._tables = {}

    def __getitem__(self, name: str) -> Table:
        # Escape a leading underscore (reserved for internal use) or dot (hidden or parent folder).
        escaped_name = re.sub(
            r"^[_.]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
        )
        path = f"{self.folder}/{escaped_name}"
        return self._tables.setdefault(name, Table(self.spark, path))

    @functools.cached_property
    def live(self) -> "Warehouse":
        """The streaming state tables, stored separately because their rows are not yet merged."""
        return Warehouse(self.spark, f"{self.folder}/_live")

    def table_names(self) -> list[str]:
        """Return the names of all tables with at least one commit."""
        names = map(unquote, folders.list_names(self.spark, self.folder))
        return [name for name in dict.fromkeys(names) if self[name].exists()]

    def read_all(self) -> dict[str, DataFrame]:
        """Return the current snapshot of every table, keyed by name."""
        return {name: self[name].read() for name in self.table_names()}

    def obsolete_files(self) -> list[str]:
        """Return the ``Table.obsolete_files`` patterns of all tables."""
        return [
            pattern
            for name in self.table_names()
            for pattern in self[name].obsolete_files()
        ]

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.folder}/_checkpoints/{stream_name}"
