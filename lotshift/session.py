"""Session settings and the shared folders jobs write to.

Jobs cut long lineages with ``DataFrame.checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``.  Only in local mode, and only when
that setting is absent, does :func:`checkpoint_dir` create a folder of its own.
Written tables go to the session catalog, so their storage follows
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DATABASE_CONF = "spark.lotshift.database"

# Settings for runs at any scale: adaptive execution re-plans joins and
# partition counts from real sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints are deleted once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lotshift", **conf) -> SparkSession:
    """A session with the recommended settings; extra keyword settings win."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    In local mode it is set to a new private folder when unset; executors on
    other machines could not see such a folder, so there it must be set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="lotshift-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and return the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def database(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_CONF, "default")


def table_name(spark: SparkSession, name: str) -> str:
    return f"{database(spark)}.{name}"
