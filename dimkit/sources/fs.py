"""Small file-system queries on any Hadoop URI (local, HDFS, object stores) through Spark's JVM."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when ``path`` does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one data file (names not starting with ``_`` or ``.``)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            return True
    return False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file, or a folder with all it holds. Nothing happens if ``path`` does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time) of every file below ``path``: changes when the data does."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return ()
    out = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))
