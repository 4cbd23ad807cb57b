"""Event-log helpers.

The log may deliver an event more than once; copies are identical rows with
the same ``event_id``. Operators that count use ``count_distinct(event_id)``
inside their own aggregation, so no extra shuffle is paid; operators that emit
one row per event de-duplicate after their filters, so the shuffle only
carries the rows they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ("event_id", "user_id", "session_id", "device_id", "event_type",
                 "sku", "metadata_json", "created_at")


def one_row_per_event(events: DataFrame) -> DataFrame:
    """Keep one copy of every event.

    Copies are equal in every column, so all columns are the key: Spark then
    hashes the rows, where values outside the key would make it sort them.
    """
    return events.dropDuplicates()


def of_type(events: DataFrame, *types: str) -> DataFrame:
    """Events whose type is exactly one of ``types`` (case-sensitive)."""
    if len(types) == 1:
        return events.filter(F.col("event_type") == types[0])
    return events.filter(F.col("event_type").isin(*types))
