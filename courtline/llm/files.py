"""Binary files that tasks write to, and read from, storage shared by the cluster."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """Path and open stream of a file that no other task attempt writes.

    A retried task writes new files; only those named by the attempt that
    finished are ever read, so a lost executor leaves no half-written data in use.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, local = _located(path)
    system.create_dir(local.rpartition("/")[0])
    return path, system.open_output_stream(local, compression=None)


def open_file(path: str):
    """A file open for reading at any position."""
    system, local = _located(path)
    return system.open_input_file(local)


def spread(files: DataFrame, column: str) -> DataFrame:
    """Deal a short table of file names to as many tasks as a shuffle has, to read the files in parallel."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)
