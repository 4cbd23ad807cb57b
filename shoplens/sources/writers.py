"""Snapshot writers: every write goes to a new version folder, and the
version becomes visible only when complete, by writing a one-row pointer.

Parquet folders cannot be updated in place, and a job must never overwrite
the folder it is reading. Readers resolve the pointer with
``read_current``; they see either the previous complete version or the new
complete one, never a mix. Pointers are added with rising numbers and never
replaced, so there is a current version at every moment.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_run_dir

POINTER = "_current"
POINTER_SCHEMA = "path string, mark bigint, number bigint"


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"


def publish(spark: SparkSession, base: str, version_path: str, mark: int | None = None) -> None:
    """Point ``base`` at a completely written version folder; ``mark`` may
    record how far the version reaches (such as the last merged batch)."""
    last = _pointer(spark, base)
    number = (last["number"] or 0) + 1 if last else 1
    (spark.createDataFrame([(version_path, mark, number)], POINTER_SCHEMA)
     .coalesce(1).write.mode("append").json(f"{base.rstrip('/')}/{POINTER}"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that cannot be reached raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _pointer(spark: SparkSession, base: str):
    path = f"{base.rstrip('/')}/{POINTER}"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(POINTER_SCHEMA).json(path).orderBy(F.col("number").desc_nulls_last()).first()


def current_version(spark: SparkSession, base: str) -> str | None:
    row = _pointer(spark, base)
    return row["path"] if row else None


def current_mark(spark: SparkSession, base: str) -> int | None:
    row = _pointer(spark, base)
    return row["mark"] if row else None


# JSON keeps full microsecond timestamps (Spark's default writes milliseconds).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _options(fmt: str) -> dict[str, str]:
    return JSON_OPTIONS if fmt == "json" else {}


def write_snapshot(df: DataFrame, base: str, fmt: str = "parquet",
                   partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version under ``base`` and publish it."""
    path = new_version_path(base)
    writer = df.write.mode("error").format(fmt).options(**_options(fmt))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    publish(df.sparkSession, base, path)
    return path


def read_current(spark: SparkSession, base: str, schema=None, fmt: str = "parquet") -> DataFrame:
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published version under {base}")
    reader = spark.read.format(fmt).options(**_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_work_table(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back:
    later steps do not depend on the executors that computed it."""
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, defaults: dict | None = None,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Bulk append; omitted columns take their declared default."""
    for column, value in (defaults or {}).items():
        if column not in df.columns:
            df = df.withColumn(column, value if not isinstance(value, (str, int, float))
                               else F.lit(value))
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
