"""Event-log ingest as a file stream with exactly-once results.

Raw event files are read with the declared schema (no inference). Each
micro-batch is validated; invalid rows go to a quarantine folder with a
reason; valid rows are de-duplicated by ``event_id`` within the batch and
against the stored log, then appended partitioned by UTC event date.

Exactly once: the stream checkpoint records which files were processed, and
the anti join against the stored log makes a replayed batch write nothing new.
Copies of an event share its date, so the join lists and reads only the date
folders of the batch (a handful of days, collected as a short list), however
old the log is. Events without a time get the load time and are stored in a
folder of their own, without a date, which every batch is compared with.
The same code serves a one-off load (``trigger(availableNow=True)``) and a
continuous ingest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from shoplens.functions.events import EVENT_COLUMNS
from shoplens.functions.timefmt import utc_day
from shoplens.sources.schemas import EVENT_LOG, EVENT_TYPES
from shoplens.sources.writers import path_exists

DATE_COLUMN = "event_date"
STORED_SCHEMA = StructType(EVENT_LOG.fields + [StructField(DATE_COLUMN, DateType())])
# Spark's name for the partition of rows without a value.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
# Files that one batch writes for one date, at most.
FILES_PER_DATE = 4


def read_event_files(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw event files under ``source``, read with the declared schema."""
    reader = spark.readStream.schema(EVENT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def rejection_reason() -> F.Column:
    """Why a raw event row is invalid; NULL for a valid row."""
    kind = F.col("event_type")
    return (F.when(F.col("event_id").isNull(), F.lit("null event_id"))
            .when(kind.isNull(), F.lit("null event_type"))
            .when(~kind.isin(*EVENT_TYPES), F.concat(F.lit("unknown event_type: "), kind)))


def stored_events(spark: SparkSession, store: str, days: list[dt.date]) -> DataFrame | None:
    """Stored events of some days and those that came without a time; None if there are no such files."""
    folders = [f"{store}/{DATE_COLUMN}={day}" for day in [*days, NO_DATE]]
    found = [folder for folder in folders if path_exists(spark, folder)]
    return spark.read.schema(STORED_SCHEMA).option("basePath", store).parquet(*found) if found else None


def ingest_batch(batch: DataFrame, store: str, quarantine: str, as_of: str | dt.datetime,
                 batch_id: int | None = None) -> None:
    """Validate one batch, quarantine bad rows and append new events."""
    spark = batch.sparkSession
    now = F.lit(str(as_of)).cast("timestamp")
    # The batch feeds the quarantine, the date list and the append: keep it.
    checked = batch.withColumn("reason", rejection_reason()).persist()
    bad = checked.filter(F.col("reason").isNotNull())
    rejected = quarantine if batch_id is None else f"{quarantine}/batch_id={batch_id}"
    # A batch that is replayed after a crash may have written its rejected rows already.
    if batch_id is None or not path_exists(spark, f"{rejected}/_SUCCESS"):
        bad.write.mode("append").parquet(rejected)
    valid = (checked.filter(F.col("reason").isNull())
             .select(*EVENT_COLUMNS, utc_day("created_at").alias(DATE_COLUMN))
             .dropDuplicates(["event_id"])
             .withColumn("created_at", F.coalesce(F.col("created_at"), now)))
    days = [r[0] for r in valid.select(DATE_COLUMN).distinct().collect() if r[0]]
    known = stored_events(spark, store, days)
    if known is not None:
        valid = valid.join(known.select("event_id"), "event_id", "left_anti")
    spread = F.pmod(F.xxhash64("event_id"), F.lit(FILES_PER_DATE))
    valid.repartition(DATE_COLUMN, spread).write.mode("append").partitionBy(DATE_COLUMN).parquet(store)
    checked.unpersist()


def start_event_ingest(events: DataFrame, store: str, quarantine: str, checkpoint: str,
                       as_of: str | dt.datetime, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what is there and stops."""
    writer = (events.writeStream
              .foreachBatch(lambda df, batch_id: ingest_batch(df, store, quarantine, as_of,
                                                              batch_id))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored log with its eight declared columns."""
    return (spark.read.schema(STORED_SCHEMA).parquet(store)
            .select(*EVENT_COLUMNS))


def event_ingest(spark: SparkSession, source: str, out: str,
                 as_of: str | dt.datetime = "2025-09-10",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every file under ``source`` into ``out/log`` and return the stored log.

    Safe to stop and rerun: the checkpoint under ``out`` resumes where the
    previous run stopped, and already stored events are never stored again.
    """
    events = read_event_files(spark, source, max_files_per_trigger)
    query = start_event_ingest(events, f"{out}/log", f"{out}/quarantine",
                               f"{out}/checkpoint", as_of, available_now=True)
    query.awaitTermination()
    return read_store(spark, f"{out}/log")
