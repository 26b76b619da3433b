"""Spark session settings and shared-storage locations."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast of small aggregates, skew splitting, partition coalescing) and
# Arrow for the few Python-side steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "loanlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so the
    folder must be visible to every executor. It is read from the session and
    never invented here.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def cut_lineage(df):
    """Materialise ``df`` to the shared checkpoint folder and return it.

    Reliable checkpoints survive lost executors, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def concurrently(function, items: list) -> list:
    """Call ``function`` on all items at once; its Spark jobs stay in the caller's job group."""
    inheriting = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return [call.result() for call in [pool.submit(inheriting(function), x) for x in items]]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python on executors (pandas tasks) call this, so they
    work however the driver found the package. The archive is built from the
    installed sources and distributed by Spark's own file server.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        # a cluster filesystem: write through Hadoop so every node can fetch it
        path = f"{root}/pyfiles/loanlens-{digest}.zip"
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            out = fs.create(hpath, True)
            try:
                out.write(bytearray(data))
            finally:
                out.close()
    else:
        os.makedirs(os.path.join(local, "pyfiles"), exist_ok=True)
        path = os.path.join(local, "pyfiles", f"loanlens-{digest}.zip")
        if not os.path.exists(path):
            with open(path, "wb") as f:
                f.write(data)
    sc.addPyFile(path)
    _SHIPPED.add(app)


def code_version() -> str:
    """A digest of this package's sources, part of the keys of cached models and
    stream state so that a code change never reuses state built by older code."""
    import hashlib
    import os

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha256()
    for base, _, files in sorted(os.walk(pkg_dir)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as f:
                    h.update(name.encode() + f.read())
    return h.hexdigest()[:12]
