"""Files in shared storage: listed and published through Hadoop, written and read in tasks through Arrow."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def filesystem(uri: str):
    """The pyarrow file system and path of a folder that Spark also reads."""
    from pyarrow import fs

    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed_file(folder: str, name: str) -> Iterator:
    """A file to write in a shared folder, which gets its name only once complete.

    A task that is run again replaces the file by an equal one."""
    store, path = filesystem(folder)
    store.create_dir(path)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, f"{path}/{name}")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark opens them."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of all that lies directly in a folder, in order; none if it is missing."""
    where, store = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(where)) if store.exists(where) else []


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the names, sizes and times of all files below the paths; no file is read."""
    found = []
    for path in paths:
        where, store = hadoop_path(spark, path)
        files = store.listFiles(where, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


class AlreadyThere(Exception):
    """Another writer has published a file of this name."""


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file that appears whole or not at all, and replaces none."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    temporary, store = hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = store.create(temporary, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        store.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_old = gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(temporary, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), keep_old)
    except Py4JJavaError as error:
        store.delete(temporary, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            raise AlreadyThere(f"{folder}/{name}") from error
        raise
