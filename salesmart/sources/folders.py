"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage Spark can read.
"""

import re
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

from pyspark.sql import SparkSession

# Matches the files Spark reads as data, excluding marker and checksum files.
DATA_FILE_GLOB = "[!_.]*"

# Matches glob metacharacters. Valid as both a glob and a regular expression.
_GLOB_CHAR_PATTERN = r"[\\\*\?\[\]\{\}]"


class FileInfo(NamedTuple):
    """A file's path, size and modification time."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.split("/")[-1]

    @property
    def folder(self) -> str:
        return self.path.split("/")[-2]


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving a relative one against the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(f"({_GLOB_CHAR_PATTERN})", r"\\\1", path)


def _to_file_infos(statuses: Iterable) -> list[FileInfo]:
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
        if status.isFile()
    )


def find_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """Return the files matching a glob pattern, sorted by path and excluding directories."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return _to_file_infos(fs.globStatus(hadoop_path) or ())


def list_files(spark: SparkSession, folder: str, depth: int = 0) -> list[FileInfo]:
    """List the files exactly ``depth`` subdirectories below ``folder``, sorted by path.

    Unlike globbing, this handles any file name, including names that contain a colon.
    """
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    for _ in range(depth):
        child_listings = (
            fs.listStatus(status.getPath())
            for status in statuses
            if status.isDirectory()
        )
        statuses = list(chain.from_iterable(child_listings))
    return _to_file_infos(statuses)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def is_readable_in_place(file: FileInfo) -> bool:
    """Check if Spark can read a file at its path. It skips hidden files and can fail on colons."""
    path = re.sub(r"^\w+:(//[^/]*)?", "", file.path)
    if file.name.startswith((".", "_")) or ":" in file.name:
        return False
    return not (":" in path and re.search(_GLOB_CHAR_PATTERN, path))


def has_wildcard_names(spark: SparkSession, folder: str) -> bool:
    """Check if a directory's path or a direct child's name has a glob character such as ``[``."""
    path_match = re.search(_GLOB_CHAR_PATTERN, qualify_path(spark, folder))
    return bool(
        path_match or count_glob_matches(spark, f"{folder}/*{_GLOB_CHAR_PATTERN}*")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check if a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check if the path is an existing directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path."""
    source_fs, source_path = get_fs_and_path(spark, source)
    if ":" in source_path.getName() and source_fs.getScheme() == "file":
        # Bypass checksums: a colon makes the checksum file's path invalid, so the lookup fails.
        source_fs = source_fs.getRawFileSystem()
    target_fs, target_path = get_fs_and_path(spark, target)
    streams = source_fs.open(source_path), target_fs.create(target_path, False)
    getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
        *streams, 1 << 20, True
    )


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = get_fs_and_path(spark, source)
    _, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
