"""The job store: a folder of written tables, fitted state and saved models.

Its location is the session setting ``spark.cuvee.store.dir``; without it, a ``cuvee-store``
folder in the shared checkpoint folder, else in the SQL warehouse folder. Work that is fitted
once and reused (cuts, models, backfilled tables) is written under a name plus a fingerprint of
its inputs, so a later run on the same inputs reuses it and a run on changed inputs refits. Logs
and other tables that runs append to stay in one place per data folder.

All file-system access goes through Hadoop's FileSystem API, so the store may live on any
shared file system the cluster can reach.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cuvee.session import checkpoint_dir

STORE_CONF = "spark.cuvee.store.dir"
MARKER = "_COMPLETE"


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/cuvee-store"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def input_fingerprint(paths: Sequence[str], extra: str = "", spark: SparkSession | None = None) -> str:
    """Identity of a set of input files or folders: paths, sizes and modification times."""
    spark = spark or SparkSession.getActiveSession()
    h = hashlib.sha1(extra.encode())
    for path in paths:
        fs, p = _fs(spark, path)
        entries = []
        if fs.exists(p):
            it = fs.listFiles(p, True)
            while it.hasNext():
                st = it.next()
                entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime() // 1000))
        else:
            entries.append((path, -1, -1))
        h.update(json.dumps(sorted(entries)).encode())
    return h.hexdigest()[:16]


def artifact_dir(spark: SparkSession, name: str, fingerprint: str) -> str:
    return f"{store_root(spark)}/{name}/{fingerprint}"


def lasting_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of a table that runs append to: one for each ``data_dir``, and the same one after
    the tables in it have changed."""
    return f"{store_root(spark)}/{name}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def is_complete(path: str, spark: SparkSession | None = None) -> bool:
    spark = spark or SparkSession.getActiveSession()
    return exists(spark, f"{path}/{MARKER}")


def mark_complete(path: str, info: dict | None = None, spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    write_text(spark, f"{path}/{MARKER}", json.dumps(info or {}))


def read_marker(path: str, spark: SparkSession | None = None) -> dict:
    spark = spark or SparkSession.getActiveSession()
    return json.loads(read_text(spark, f"{path}/{MARKER}"))
