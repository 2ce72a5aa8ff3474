"""Static lookup tables loaded with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Tracer products: product code and the health programme it is tracked for.
TRACER_PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_code", StringType(), True),
        StructField("health_program", StringType(), True),
    ]
)


def key_violations(df: DataFrame, key: str) -> tuple[int, int]:
    """``(null_keys, repeated_keys)`` of a lookup, from one distributed aggregate each."""
    nulls = df.where(F.col(key).isNull()).count()
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).count()
    return nulls, repeated


def load_lookup(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a lookup with its declared schema and check that ``key`` is filled and unique.

    Raises ``ValueError`` instead of returning a lookup that would multiply
    or drop rows in the joins that use it. CSV input is read with a header.
    """
    reader = spark.read.schema(schema)
    if file_format == "csv":
        df = reader.option("header", True).csv(path)
    else:
        df = reader.format(file_format).load(path)
    nulls, repeated = key_violations(df, key)
    if nulls or repeated:
        raise ValueError(f"lookup {path}: {nulls} NULL and {repeated} repeated values of {key}")
    return df


def load_tracer_products(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """The tracer product lookup, values as stored (no trimming or case folding)."""
    return load_lookup(spark, path, TRACER_PRODUCTS_SCHEMA, "product_code", file_format)
