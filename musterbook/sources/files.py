"""Helpers for small marker files and directory listings on any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_skipped_paths(spark: SparkSession, location: str) -> list[str]:
    """List paths at or under ``location`` that Spark skips because their names start with ``_``.

    ``_SUCCESS`` markers are excluded because they are not data files.
    """
    fs, path = _get_fs_and_path(spark, location)
    skipped = [fs.makeQualified(path)] if path.getName().startswith("_") else []
    while fs.globStatus(_get_fs_and_path(spark, f"{location}/*")[1]):
        skipped += [
            status.getPath()
            for status in fs.globStatus(_get_fs_and_path(spark, f"{location}/_*")[1])
        ]
        location += "/*"
    return [
        entry.toUri().toString() for entry in skipped if entry.getName() != "_SUCCESS"
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path for ``location``, or None if its URI scheme is not ``file``."""
    fs, path = _get_fs_and_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    create_bytes_atomically(spark, location, text.encode())


def create_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    if fs.exists(path):
        raise FileExistsError(location)
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote in this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
