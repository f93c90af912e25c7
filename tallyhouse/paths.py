"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from contextlib import closing
from itertools import takewhile

from pyspark.sql import SparkSession

from tallyhouse.errors import OutputError


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = locate(spark, path)
    return file_system.exists(jvm_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    file_system, jvm_path = locate(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or ()
    ]


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of a file, a folder or all matches of a glob pattern."""
    file_system, jvm_path = locate(spark, pattern)
    matches = file_system.globStatus(jvm_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def get_root_depth(spark: SparkSession, pattern: str) -> int:
    """Return the depth of an input's root folder: the folder itself, a file's parent, or a glob's literal prefix."""
    file_system, jvm_path = locate(spark, pattern)
    qualified = file_system.makeQualified(jvm_path)
    parts = [part for part in qualified.toUri().getPath().split("/") if part]
    n_literal = len(
        list(takewhile(lambda part: not re.search(r"[*?\[{]", part), parts))
    )
    return (
        n_literal - 1
        if n_literal == len(parts) and file_system.isFile(qualified)
        else n_literal
    )


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file's contents start with ``prefix``."""
    file_system, jvm_path = locate(spark, path)
    with closing(file_system.open(jvm_path)) as file:
        return file.readNBytes(len(prefix)) == prefix


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read an entire small file as text."""
    file_system, jvm_path = locate(spark, path)
    with closing(file_system.open(jvm_path)) as file:
        return file.readAllBytes().decode()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders as needed."""
    file_system, jvm_path = locate(spark, path)
    with closing(file_system.create(jvm_path)) as file:
        file.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    check_output_absent(spark, target)
    file_system, jvm_target = locate(spark, target)
    file_system.mkdirs(jvm_target.getParent())
    if not file_system.rename(locate(spark, source)[1], jvm_target):
        raise OutputError(f"could not move {source} to {target}")


def check_output_absent(spark: SparkSession, output: str) -> None:
    """Raise ``OutputError`` if ``output`` exists."""
    if exists(spark, output):
        raise OutputError(f"output {output} already exists")


def check_no_input_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ``OutputError`` if ``output`` equals, contains or is inside one of ``inputs``.

    Overwriting such a folder would destroy the input, or make the next run read this run's output.
    """
    target = _canonicalize_path(spark, output)
    for pattern in inputs:
        for match in glob(spark, pattern) or [pattern]:
            source = _canonicalize_path(spark, match)
            if source.startswith(target) or target.startswith(source):
                raise OutputError(f"output {output} overlaps {pattern}")


def check_no_unexpected_files(spark: SparkSession, output: str, own_names: str) -> None:
    """Raise ``OutputError`` if ``output`` contains anything that a previous run could not have written.

    A run writes names that match the regular expression ``own_names``, plus Spark's hidden marker files and staging
    folders. Anything else suggests a mistyped path.
    """
    file_system, jvm_path = locate(spark, output)
    for status in (
        file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else ()
    ):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and not re.fullmatch(own_names, name):
            raise OutputError(
                f"output {output} holds '{name}', which is not the output of an earlier run"
            )


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical URI of ``path``, with a trailing slash so that prefix checks match whole folder names."""
    file_system, jvm_path = locate(spark, path)
    uri = file_system.makeQualified(jvm_path).toUri()
    scheme = uri.getScheme()
    folder = os.path.realpath(uri.getPath()) if scheme == "file" else uri.getPath()
    return f"{scheme}://{uri.getAuthority() or ''}{folder.rstrip('/')}/"
