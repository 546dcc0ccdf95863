"""Lookup seeds (payment codes, taxi zones) read with their declared schema.

Seeds are small reference tables shipped as headered CSV or Parquet. They
are read with the declared column types, failing on malformed rows, and
strings are kept byte for byte: the literal ``NA`` and ``N/A`` values of the
zone seed are values, not NULL markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.schemas import PAYMENT_SCHEMA, ZONE_SCHEMA


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV or Parquet seed into ``schema``; a malformed row fails the read."""
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("escape", '"')
            .csv(path)
        )
    df = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"seed {path} lacks declared columns {missing}")
    # Cast with ANSI semantics: a value that does not fit its declared type raises.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_payment_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_seed(spark, path, PAYMENT_SCHEMA)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_seed(spark, path, ZONE_SCHEMA)
