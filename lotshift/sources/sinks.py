"""Writers for tables and reports.

Outputs are tables of the session catalog (database from the setting
``spark.lotshift.database``, default ``default``).  Each write replaces the
whole table, so a rerun after a failure leaves exactly the rows of the last
complete run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotshift.session import table_name


def plain_number(c: Column) -> Column:
    """Number as text with all its digits, without exponent and without trailing zeros.

    Numbers of 1e38 and more, and those with more than 37 decimal places, keep
    their exponent.
    """
    text = c.cast("string")
    size = F.abs(c.cast("double"))
    digits = F.when(size >= 1e17, text.try_cast("decimal(38,0)").cast("string")).when(
        size >= 1, text.try_cast("decimal(38,18)").cast("string")
    )
    small = F.when(size >= 1e-20, text.try_cast("decimal(38,37)").cast("string"))
    text = F.when(text.contains("E"), F.coalesce(digits, small, text)).otherwise(text)
    return F.when(text.contains("."), F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")).otherwise(text)


def report_text(df: DataFrame) -> DataFrame:
    """Every column as text: fractional numbers without exponent, NULL kept."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = plain_number(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_table(writer: DataFrameWriter, spark: SparkSession, full: str) -> None:
    """Save ``writer``'s rows as table ``full`` in a folder of its own in the warehouse.

    The folder is named explicitly, so a later session whose catalog does not
    know the table can replace what an earlier one left there.
    """
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tables/{full.replace('.', '/')}"
    writer.option("path", folder).saveAsTable(full)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
    """Replace table ``name`` with ``df``; returns the qualified table name."""
    full = table_name(df.sparkSession, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    write_table(writer, df.sparkSession, full)
    return full


def save_report(df: DataFrame, name: str, sep: str = ",", order_by: Sequence[str] = ()) -> str:
    """Replace report table ``name`` with ``df`` as delimited text with a header.

    NULL is written as ``NA``, numbers with all digits and without exponent, and
    text as it is, white space and line breaks included.  ``sep=","`` gives CSV,
    ``sep="\\t"`` tab-separated text for spreadsheets.  ``order_by`` sorts the rows
    of the written files.
    """
    full = table_name(df.sparkSession, name)
    if order_by:
        df = df.orderBy(*order_by)
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}
    text = {"header": "true", "sep": sep, "nullValue": "NA", "escape": '"'}
    write_table(report_text(df).write.mode("overwrite").format("csv").options(**exact, **text), df.sparkSession, full)
    return full


#: Where this process put the partitions that it switched, by table and partition.
_switched: dict[tuple[str, str], str] = {}


def switch_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for, so that a stop at any moment loses nothing.

    The new files are written first, to a folder of their own; then the catalog
    is told, partition by partition, where its files are now.  Each partition is
    whole at all times, old or new.  Files that this process wrote are deleted
    once it has replaced them; those of earlier runs stay until the table is
    written anew.  ``df`` is read once, before anything is switched, so it may
    read ``table`` itself.  Partition values are whole numbers.
    """
    spark = df.sparkSession
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect()}
    version = f"{described['Location']}/_version-{uuid.uuid4().hex}"
    df.select(*spark.table(table).columns).write.partitionBy(*keys).parquet(version)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    # One row per partition, not per data row.
    written = spark.read.schema(spark.table(table).schema).parquet(version)
    parts = [[f"{k}={int(row[k])}" for k in keys] for row in written.select(*keys).distinct().collect()]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda p: point_partition(spark, table, p, f"{version}/{'/'.join(p)}", "/".join(p) in known), parts))
    spark.catalog.refreshTable(table)
    for part in map("/".join, parts):
        replaced = _switched.get((described["Location"], part))
        _switched[described["Location"], part] = f"{version}/{part}"
        if replaced:
            remove_folder(spark, replaced)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def point_partition(spark: SparkSession, table: str, values: Sequence[str], folder: str, exists: bool) -> None:
    """Make ``folder`` the place of one partition's files."""
    partition, place = f"PARTITION ({', '.join(values)})", folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{place}'" if exists else f"ALTER TABLE {table} ADD {partition} LOCATION '{place}'")
