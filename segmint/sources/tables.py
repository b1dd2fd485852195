"""Input tables: declared schemas and a loader that rejects differing files.

Each input has a fixed schema; a file whose
column names or types differ is rejected before any work starts, because a
silently re-typed money or key column would corrupt every downstream figure.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "customer_detail": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "order_header": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("order_date", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "order_detail": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("discount", MONEY),
        T.StructField("total_computed", MONEY),
    ]),
    "employee_detail": T.StructType([
        T.StructField("employee_id", T.StringType()),
        T.StructField("department", T.StringType()),
    ]),
    "cohort_profile": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("income_group", T.StringType()),
        T.StructField("age_group", T.StringType()),
    ]),
    "state_region": T.StructType([
        T.StructField("state_code", T.StringType()),
        T.StructField("region", T.StringType()),
    ]),
    "segment_traits": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("traits_segment", T.StringType()),
        T.StructField("micro_segments", T.StringType()),
    ]),
    "segment_list_history": T.StructType([
        T.StructField("project_id", T.StringType()),
        T.StructField("widget_id", T.StringType()),
        T.StructField("sno", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("micro_segment", T.StringType()),
        T.StructField("trait_segment", T.StringType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "recency_list_history": T.StructType([
        T.StructField("project_id", T.StringType()),
        T.StructField("widget_id", T.StringType()),
        T.StructField("sno", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", MONEY),
        T.StructField("recency_band", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A source file does not carry the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has the declared columns and types."""
    want, got = _shape(SCHEMAS[name]), _shape(df.schema)
    if want != got:
        raise SchemaMismatch(f"{name}: expected {want}, found {got}")
    return df


def table_path(source: str, name: str) -> str:
    """Location of one table inside a source folder (``<folder>/<name>.parquet``)."""
    return os.path.join(source, f"{name}.parquet") if "://" not in source else f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one Parquet table and check its schema against the declaration."""
    df = spark.read.parquet(table_path(source, name))
    return check_schema(df, name)


@dataclass
class Tables:
    """Lazy handles on the input tables of one source folder.

    Attributes are read on first use, so a job that never touches a table
    never lists its files.
    """

    spark: SparkSession
    source: str

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = read_table(self.spark, self.source, name)
        object.__setattr__(self, name, df)
        return df

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with some of them exchanged, for example for the rows received so far."""
        other = Tables(self.spark, self.source)
        for name, df in frames.items():
            object.__setattr__(other, name, df)
        return other


def load_tables(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source)
