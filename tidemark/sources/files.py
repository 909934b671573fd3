"""Listing, and small files written whole, on any file system that Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Marks a folder that was written whole. Its name keeps readers of the data from taking it for data.
FINISHED = "_finished"


def _file_system(spark: SparkSession, name: str):
    """The file system of a path, and the path as that file system knows it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern, in order.

    The pattern resolves as any path Spark reads does: without a scheme it means
    the cluster's default file system, not the driver's disk. Only the folders
    the pattern names are listed, never the files below a match. A failure to
    list them is raised, not taken for their absence.
    """
    files, path = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in files.globStatus(path) or [])


def file_versions(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of what matches a glob pattern, in order."""
    files, path = _file_system(spark, pattern)
    found = files.globStatus(path) or []
    return sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in found)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a file or a folder) exists."""
    return bool(matching_paths(spark, path))


def write_once(spark: SparkSession, name: str, text: str) -> None:
    """Make a small text file that readers see whole or not at all; fail if it is there already."""
    files, path = _file_system(spark, name)
    folder, _, file = name.rpartition("/")
    _, draft = _file_system(spark, f"{folder}/.{file}-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if files.exists(path) or not files.rename(draft, path):
        files.delete(draft, False)
        raise FileExistsError(f"{name} is there already: another job writes to the same table")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Mark a folder as written whole, for ``finished_folders``."""
    write_once(spark, f"{folder.rstrip('/')}/{FINISHED}", "")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that are marked as written whole, in order."""
    return [found.rsplit("/", 1)[0] for found in matching_paths(spark, f"{pattern.rstrip('/')}/{FINISHED}")]
