"""Path utilities built on the Hadoop FileSystem API, which supports any storage Spark can read."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark would resolve it."""
    hadoop_path, file_system = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match a glob; empty if the directory doesn't exist."""
    escaped_dir = re.sub(r"([\[\]{}*?\\])", r"\\\1", directory)
    hadoop_path, file_system = resolve(spark, f"{escaped_dir}/{pattern}")
    return [
        match.getPath().toString()
        for match in file_system.globStatus(hadoop_path) or ()
    ]


def unread_files(
    spark: SparkSession, pattern: str, files_read: int
) -> Iterator[tuple[str, str]]:
    """Yield ``(path, reason)`` for each file that Spark's readers silently skip.

    Directories are walked only if they contain more than ``files_read`` files. Empty hidden files,
    such as ``_SUCCESS``, are markers and are not reported.
    """
    hadoop_path, file_system = resolve(spark, pattern)
    roots = list(file_system.globStatus(hadoop_path) or ())
    if (
        sum(file_system.getContentSummary(r.getPath()).getFileCount() for r in roots)
        <= files_read
    ):
        return

    def walk(entry: JavaObject, is_hidden: bool) -> Iterator[tuple[str, str]]:
        if entry.isDirectory():
            for child in file_system.listStatus(entry.getPath()):
                yield from walk(child, is_hidden or _has_hidden_name(child))
        elif is_hidden == (entry.getLen() > 0):
            yield entry.getPath().toUri().toString(), (
                "hidden name" if is_hidden else "empty file"
            )

    for root in roots:
        yield from walk(root, root.isFile() and _has_hidden_name(root))


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def _has_hidden_name(entry: JavaObject) -> bool:
    return bool(re.fullmatch(r"_[^=]*|\..*|.*\._COPYING_", entry.getPath().getName()))
