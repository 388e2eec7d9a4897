"""Where jobs keep what they write.

Result tables go under the session's warehouse folder, which a cluster points
at shared storage. Streaming checkpoints and lineage cuts go under the folder
named by ``spark.checkpoint.dir``; that setting is read from the session and is
only filled in, below the warehouse folder, when the session leaves it unset.
Both roots can be overridden per call by passing an explicit path.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of a result table called ``name``."""
    return _join(root or warehouse_root(spark), name)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` when the session sets it; otherwise a folder
    below the warehouse folder, so checkpoints land on the same shared storage
    as the tables.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_root(spark), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def checkpoint_path(spark: SparkSession, name: str) -> str:
    return _join(checkpoint_root(spark), name)


def source_tag(*paths: str) -> str:
    """Short stable tag of the input paths, so state kept for one input
    (a streaming checkpoint, a fitted model) is never reused for another."""
    digest = hashlib.sha1("\x00".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def _data_files(spark: SparkSession, path: str) -> list[tuple[int, str, int]]:
    """Time, path and size of every file of a table."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listing = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    files = []
    while listing.hasNext():
        f = listing.next()
        if not f.getPath().getName().startswith(("_", ".")):
            files.append((f.getModificationTime(), str(f.getPath()), f.getLen()))
    return sorted(files)


def data_version(spark: SparkSession, path: str) -> str:
    """Short tag that changes with the name, size or time of any file of a table."""
    return source_tag(path, *map(str, _data_files(spark, path)))


def data_origin(spark: SparkSession, path: str) -> str:
    """Short tag that changes when a table is replaced, but not when files are added:
    it names the oldest file."""
    return source_tag(path, *map(str, _data_files(spark, path)[:1]))


def data_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files of a table."""
    return sum(size for _, _, size in _data_files(spark, path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` in text order; none if there is no such folder."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()) if fs.exists(root) else []


def new_version(root: str) -> str:
    """A folder below ``root`` that nothing else writes to."""
    return _join(root, uuid.uuid4().hex)


def next_version(spark: SparkSession, root: str) -> str:
    """Like :func:`new_version`, but its name sorts after those of all folders there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    last = max((int(n[:10]) for n in names if n[:10].isdigit()), default=0)
    return _join(root, f"{last + 1:010d}-{uuid.uuid4().hex}")


def finished_version(spark: SparkSession, root: str, marker: str = "_SUCCESS", newest: bool = False) -> str | None:
    """A completely written folder below ``root``, or None. Jobs that start
    together may write several equal ones; none is ever replaced. With ``newest``,
    the last of those that :func:`next_version` named."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()), reverse=newest)
    done = (n for n in names if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_join(root, n, marker))))
    return next((_join(root, n) for n in done), None)
