"""Shop tables in an operational relational database, over JDBC.

Reads split the key range into ``partitions`` parallel range queries, with
the bounds taken from the table itself; appends write in batches from every
partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import SCHEMAS


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest key, read with one aggregate query."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(spark: SparkSession, url: str, table: str, key: str, partitions: int = 64,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``partitions`` key ranges, cast to its declared schema."""
    props = dict(properties or {})
    bounds = key_bounds(spark, url, table, key, props)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=bounds[0],
                             upperBound=bounds[1] + 1, numPartitions=partitions,
                             properties=props)
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields
                       if f.name in df.columns])


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 5000,
                 properties: dict[str, str] | None = None) -> None:
    """Append rows to a table, ``batch_size`` rows per round trip."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
