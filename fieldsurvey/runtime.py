"""Session helpers: shared storage, size-checked broadcasts and file moves.

Jobs that cut lineage or stage output use the folder that the cluster names
in ``spark.checkpoint.dir``.  Only a local session without that setting gets
a private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest number of rows of a derived lookup that is sent to every task.
BROADCAST_MAX_ROWS = 100_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    A local session without ``spark.checkpoint.dir`` gets a fresh temporary
    folder; a cluster session without it is an error, since a folder on one
    machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="fieldsurvey-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder on shared storage for one run of a job (under the checkpoint folder)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fieldsurvey-{purpose}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, purpose: str) -> str:
    """A folder on shared storage that keeps its name between runs (for stream progress)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fieldsurvey-{purpose}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the frame
    is returned unchanged and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# ---------------------------------------------------------------------------
# File-system operations on the cluster's file system (local, HDFS, object stores)
# ---------------------------------------------------------------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` (atomic for a folder on HDFS and local disks)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made with :func:`work_dir`."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing it if present."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the listed inputs' file names, sizes and modification times."""
    import hashlib

    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs_path(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


# ---------------------------------------------------------------------------
# Python code on executors
# ---------------------------------------------------------------------------

_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python on executors (``mapInPandas``) call this first.  The
    package is zipped once per application and added with ``addPyFile``, as
    ``--py-files`` would; a cluster that installs the package already loses
    nothing but one small upload.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="fieldsurvey-lib-")
    archive = os.path.join(folder, "fieldsurvey.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("fieldsurvey", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder."""
    fs, p = _fs_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)]
