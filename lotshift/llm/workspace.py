"""Intermediate tables of one job, kept in the shared checkpoint folder."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from lotshift.session import checkpoint_dir


class Workspace:
    """Writes intermediate tables as Parquet where every executor can read them.

    A saved table cuts the lineage, so a lost executor costs at most the stage
    that was running.  Tables live below the session's checkpoint folder; those
    that nothing reads any more can be removed with :meth:`remove`, and the rest
    goes when the program ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"
        self.made: set[str] = set()
        atexit.register(self._remove_all)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote."""
        jvm = self.spark.sparkContext._jvm
        for name in tuple(names):
            if name in self.made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.made.discard(name)

    def _remove_all(self) -> None:
        with contextlib.suppress(Exception):  # the gateway to Spark may be gone by then
            self.remove(*self.made)
