"""Readers for the lot panel and its update deliveries."""

from __future__ import annotations

import csv
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lotshift.schema import PANEL_SCHEMA, PERMITS_SCHEMA, UPDATES_SCHEMA, conform


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The yearly lot panel, checked against :data:`PANEL_SCHEMA`.

    ``src_row`` is the row's input position; it must be unique and breaks
    every tie between rows of the same lot and year.
    """
    return conform(spark.read.parquet(path), PANEL_SCHEMA, "tax_lots")


def first_lines(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Each text file under ``path`` that is not empty, in order of name, with its first line; no more is read of it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(uri: str) -> tuple[str, str | None]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return file.toString(), reader.readLine()
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return [(file, line) for file, line in pool.map(first_line, sorted(spark.read.text(path).inputFiles())) if line]


def read_panel_csv(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """The panel from a folder of CSV files with headers, which hold no row positions.

    ``src_row`` numbers the rows of all files from 1, in order of file path and
    then of place in the file, the same on every run.  Columns are found by name,
    in any order; a file that lacks one raises ValueError naming both.  Only
    ``null_value`` and fields with nothing in them, not even quotes, are NULL.  Quoted fields may hold line breaks, so one
    task reads each file; deliver a large panel in many files.
    """
    names = [f.name for f in PANEL_SCHEMA if f.name != "src_row"]
    headers: dict[tuple[str, ...], list[str]] = {}
    for file, header in first_lines(spark, path):
        columns = tuple(next(csv.reader([header.lstrip("\ufeff")])))
        for name in names:
            if name not in columns:
                raise ValueError(f"{file} lacks column {name}")
        headers.setdefault(columns, []).append(file)
    if not headers:
        raise ValueError(f"{path} holds no file with a header")
    rows = None
    for columns, files in headers.items():
        types = {f.name: f.dataType.simpleString() for f in PANEL_SCHEMA}
        schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
        options = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": null_value, "emptyValue": ""}
        part = spark.read.schema(schema).options(**options).csv(files)
        part = part.select(F.col("_metadata.file_path").alias("__file"), *names)
        rows = part if rows is None else rows.unionByName(part)
    # One row a file.
    sizes = rows.groupBy("__file").agg(F.count("*").alias("n"))
    before = sizes.select("__file", (F.sum("n").over(Window.orderBy("__file")) - F.col("n")).alias("__before"))
    numbered = rows.mapInArrow(_number_in_file, StructType([*rows.schema.fields, StructField("__nth", LongType())]))
    placed = numbered.join(F.broadcast(before), "__file").withColumn("src_row", F.col("__before") + F.col("__nth"))
    return conform(placed, PANEL_SCHEMA, "tax_lots").select("src_row", *names)


def _number_in_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each row's place in its file, from 1.  A task reads its files whole, one after another."""
    current, seen = None, 0
    for batch in batches:
        runs, places, start = pc.run_end_encode(batch.column("__file")), [], 0
        for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            seen = seen if file == current else 0
            places.extend(range(seen + 1, seen + end - start + 1))
            current, seen, start = file, seen + end - start, end
        yield batch.append_column("__nth", pa.array(places, pa.int64()))


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Panel rows delivered after the panel, checked against :data:`UPDATES_SCHEMA`."""
    return conform(spark.read.parquet(path), UPDATES_SCHEMA, "lot_updates")


def read_permits(spark: SparkSession, path: str) -> DataFrame:
    """Filings for work on buildings, checked against :data:`PERMITS_SCHEMA`."""
    return conform(spark.read.parquet(path), PERMITS_SCHEMA, "building_permits")
