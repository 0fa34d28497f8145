"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "orderwatch", memory: str = "8g") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", memory)
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write between steps.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder; a cluster without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="orderwatch-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    files, where = file_system(spark, path)
    return files.exists(where)


def fingerprint(spark: SparkSession, paths: Iterable[str], extra: str = "") -> str:
    """A short digest of input paths and of the name, size and age of their files.

    Used to name materialised intermediate tables so that a table is reused
    only for the same inputs.
    """
    digest = hashlib.sha1(extra.encode())
    for path in sorted(paths):
        digest.update(path.encode())
        files, where = file_system(spark, path)
        if files.exists(where):
            found, entries = files.listFiles(where, True), []
            while found.hasNext():
                entry = found.next()
                entries.append(f"{entry.getPath().toString()}:{entry.getLen()}:{entry.getModificationTime()}")
            digest.update("\n".join(sorted(entries)).encode())
    return digest.hexdigest()[:16]


def data_files(spark: SparkSession, path: str) -> tuple[dict[str, str], str]:
    """The files of a table with their size and age, and the folder they lie in."""
    files, where = file_system(spark, path)
    found, entries = files.listFiles(where, True), {}
    while found.hasNext():
        entry = found.next()
        if entry.getPath().getName()[0] not in "._":
            entries[entry.getPath().toString()] = f"{entry.getLen()}:{entry.getModificationTime()}"
    return entries, path if files.getFileStatus(where).isDirectory() else path.rsplit("/", 1)[0]


def newest_text(spark: SparkSession, folder: str) -> str | None:
    """The text of the file with the greatest name that ``write_text`` left in a folder."""
    files, where = file_system(spark, folder)
    if not files.exists(where):
        return None
    names = [status.getPath() for status in files.listStatus(where) if status.getPath().getName()[0] not in "._"]
    if not names:
        return None
    stream = files.open(max(names, key=lambda p: p.getName()))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Writes a small file under a temporary name and renames it, so a reader
    never sees half of it."""
    files, final = file_system(spark, f"{folder}/{name}")
    _, partial = file_system(spark, f"{folder}/_{name}.tmp")
    out = files.create(partial)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(partial, final):
        raise OSError(f"could not write {folder}/{name}")
