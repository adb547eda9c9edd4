"""Session and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "careweave") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins at runtime (broadcast when a side turns out small,
    split skewed partitions of the hot patient), and coalesces small shuffle
    partitions.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    falls back to the SQL warehouse folder, which is shared storage on a cluster.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        base = conf_dir
    else:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        base = ctx_dir if ctx_dir else spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at :func:`shared_dir` if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that its path names. Other errors are raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def table_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """A stream of a table's files, one file a batch, whether the table is one file or a folder of part files."""
    # A pattern, because a plain path to a single file is refused as a stream's base folder.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{data_dir}/{table}.parque[t]")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/careweave/{job}/{uuid.uuid4().hex}"


_SHIPPED: set = set()


def _executors_import_package(spark: SparkSession) -> bool:
    """True when executor Python workers can already import this package."""

    def probe(batches):
        import importlib.util

        import pyarrow as pa

        found = importlib.util.find_spec(__name__.split(".")[0]) is not None
        for _ in batches:
            pass
        yield pa.RecordBatch.from_pylist([{"found": found}])

    return all(r["found"] for r in spark.range(1, numPartitions=1).mapInArrow(probe, "found boolean").collect())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per context).

    Functions run by ``mapInArrow``/``applyInPandas`` are pickled by reference
    to their module, so executors must be able to import ``careweave``. When
    the package is installed on the workers or submitted with ``--py-files``
    nothing is done; otherwise the package folder is zipped on the driver and
    distributed with ``addPyFile`` (the same mechanism as ``--py-files``).
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    if _executors_import_package(spark):
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="careweave-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
