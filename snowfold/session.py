"""Session settings, the shared work folder and small file-system helpers.

Intermediate tables and checkpoints live in the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a private
folder of its own, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of dense-id steps are removed once their plans are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "snowfold", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: AQE, skew-join splitting and ANSI casts."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        configured = tempfile.mkdtemp(prefix="snowfold-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint folder for one job's intermediate tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/snowfold-{purpose}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def files_version(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, length and modification time of a table's files; changes when they do."""
    fs, hpath = _fs_path(spark, path)
    return tuple(sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath)))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of everything in a folder."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new small file in one step: to a hidden name first, then renamed into place.

    The target must not exist yet; nothing is overwritten.
    """
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(hpath):
        raise FileExistsError(path)
    fs.mkdirs(hpath.getParent())
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), "." + hpath.getName() + "." + uuid.uuid4().hex)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not write {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
