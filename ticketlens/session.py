"""Session settings and the shared working folder.

Jobs that must write (tables, quarantines, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder must be shared storage, so it is never invented there.  Only a
local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings a job relies on; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session configured the way the jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("ticketlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ticketlens`` importable by the Python workers of this application.

    Column functions that run Python on the executors (embedding, generation,
    token counts, the blocked search) refer to this package.  Workers import it
    like any other module, so it is zipped once per application into the
    shared folder and added with ``addPyFile``, as ``--py-files`` would; on a
    cluster where the package is installed on every worker this is harmless.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{new_run_dir(spark, 'code')}/ticketlens.zip"
    write_bytes_file(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  A local-mode session
    without it gets a new folder (and the setting) for the rest of its life;
    a cluster session without it is an error, since a machine-local folder
    would not be visible to the executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="ticketlens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return _checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/ticketlens-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI (or the path itself)."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def write_bytes_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through Hadoop's file system (any scheme), replacing it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, through Hadoop's file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (commit pointers) through Hadoop's file system."""
    write_bytes_file(spark, path, text.encode("utf-8"))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file, or None when it is absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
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


__all__ = [
    "build_session",
    "ship_package",
    "shared_dir",
    "new_run_dir",
    "local_path",
    "path_exists",
    "is_directory",
    "write_bytes_file",
    "delete_folder",
    "write_text_file",
    "read_text_file",
]
