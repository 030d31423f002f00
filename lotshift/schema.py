"""Input schemas and their validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of one yearly lot snapshot, shared by the panel and its updates.
SNAPSHOT_FIELDS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("lot", T.IntegerType()),
    T.StructField("bbl", T.StringType()),
    T.StructField("app_bbl", T.LongType()),
    T.StructField("app_date", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("bldg_class", T.StringType()),
    T.StructField("bldg_area", T.DoubleType()),
    T.StructField("com_area", T.DoubleType()),
    T.StructField("res_area", T.DoubleType()),
    T.StructField("office_area", T.DoubleType()),
    T.StructField("retail_area", T.DoubleType()),
    T.StructField("garage_area", T.DoubleType()),
    T.StructField("storage_area", T.DoubleType()),
    T.StructField("factory_area", T.DoubleType()),
    T.StructField("units_res", T.IntegerType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("year_alter1", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
]

PANEL_SCHEMA = T.StructType([T.StructField("src_row", T.LongType()), *SNAPSHOT_FIELDS])

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *SNAPSHOT_FIELDS,
    ]
)

PERMITS_SCHEMA = T.StructType(
    [
        T.StructField("permit_id", T.LongType()),
        T.StructField("filed_on", T.DateType()),
        T.StructField("completed_on", T.DateType()),
        T.StructField("work", T.StringType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("bbl", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

ZONE_FEATURES_SCHEMA = T.StructType(
    [T.StructField("zone_id", T.IntegerType()), T.StructField("feature", T.StringType())]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_FIELDS]
PANEL_COLUMNS = PANEL_SCHEMA.fieldNames()
AREA_COLUMNS = [
    "bldg_area",
    "com_area",
    "res_area",
    "office_area",
    "retail_area",
    "garage_area",
    "storage_area",
    "factory_area",
]

# Columns that ingestion derives from the raw snapshot columns.
DERIVED_COLUMNS = ["boro_code", "lot_key", "parent_key", "site_key", "app_year", "class_group"]
LOT_COLUMNS = PANEL_COLUMNS + DERIVED_COLUMNS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class SchemaError(ValueError):
    """The input lacks a required column or holds one of an unusable type."""


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check ``df`` against ``schema`` and cast compatible columns to the declared types.

    A missing column, or a column whose type cannot represent the declared one
    (text where a number is expected, say), raises :class:`SchemaError`.
    Numeric columns of another width are cast.  Extra columns pass through
    after the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{what}: missing column(s) {', '.join(missing)}")
    casts, bad = [], []
    for field in schema.fields:
        have, want = present[field.name], field.dataType
        if have == want:
            casts.append(F.col(field.name))
        elif isinstance(want, _NUMERIC) and isinstance(have, _NUMERIC):
            casts.append(F.col(field.name).cast(want).alias(field.name))
        elif isinstance(want, T.TimestampType) and isinstance(have, (T.TimestampType, T.TimestampNTZType)):
            casts.append(F.col(field.name).cast(want).alias(field.name))
        elif isinstance(want, T.StringType) and isinstance(have, _NUMERIC):
            casts.append(F.col(field.name).cast(want).alias(field.name))
        else:
            bad.append(f"{field.name} is {have.simpleString()}, expected {want.simpleString()}")
    if bad:
        raise SchemaError(f"{what}: " + "; ".join(bad))
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*casts, *extra)
