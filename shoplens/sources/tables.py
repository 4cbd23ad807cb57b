"""Typed scans of the shop tables.

``ShopTables`` is the bundle every operator takes: a lazy, cached-by-name
view of the twelve tables under one root folder. Each scan uses the declared
schema, so no type is inferred and Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _type_mismatches(declared: StructType, stored: StructType, prefix: str = "") -> list[str]:
    """Declared columns missing from, or typed differently in, the stored schema.

    Nullability is not compared: Parquet writers differ in how they mark it.
    """
    stored_fields = {f.name: f for f in stored.fields}
    problems = []
    for field in declared.fields:
        name = prefix + field.name
        other = stored_fields.get(field.name)
        if other is None:
            problems.append(f"{name}: missing")
        elif not _same_type(field.dataType, other.dataType):
            problems.append(f"{name}: stored {other.dataType.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    return problems


def _same_type(a, b) -> bool:
    from pyspark.sql.types import ArrayType, MapType
    if isinstance(a, StructType) and isinstance(b, StructType):
        return not _type_mismatches(a, b)
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return _same_type(a.elementType, b.elementType)
    if isinstance(a, MapType) and isinstance(b, MapType):
        return _same_type(a.keyType, b.keyType) and _same_type(a.valueType, b.valueType)
    return a == b


def check_stored_schema(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``SchemaMismatch`` unless the stored table has every declared column
    with its declared type. Reads file footers only."""
    stored = spark.read.parquet(table_path(root, name)).schema
    problems = _type_mismatches(SCHEMAS[name], stored)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


class ShopTables:
    """Lazy bundle of the shop tables under ``root``.

    Tables can be overridden with ready DataFrames (derived tables, test
    inputs, streaming micro-batches) through ``with_tables``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} not given and no root folder set")
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "ShopTables":
        merged = dict(self._frames)
        merged.update(frames)
        return ShopTables(self.spark, self.root, merged)


def typed_table_load(spark: SparkSession, root: str) -> DataFrame:
    """One row per shop table with its stored row count.

    Every table is checked against its declared schema first; a missing or
    mistyped column fails the run instead of being coerced. Counts come from
    one union of per-table global aggregates, so Spark answers them from
    Parquet metadata where it can and runs the scans in parallel.
    """
    for name in TABLE_NAMES:
        check_stored_schema(spark, root, name)
    counts = [scan_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in TABLE_NAMES]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def scan_specs(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Spec documents exported from the document store, read with the
    declared schema: documents without a SKU are dropped and a missing
    attribute map becomes an empty one."""
    from shoplens.sources.schemas import PRODUCT_SPECS
    from shoplens.sources.writers import JSON_OPTIONS

    reader = spark.read.schema(PRODUCT_SPECS).format(fmt)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    empty = F.create_map().cast("map<string,string>")
    return (reader.load(path).filter(F.col("sku").isNotNull())
            .withColumn("attributes", F.coalesce(F.col("attributes"), empty)))
