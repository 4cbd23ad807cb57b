"""Dense, ordered surrogate keys without a single-partition window.

A global ``row_number()`` runs in one task. Instead the rows are range
partitioned on the ordering key (so partition index follows the order),
numbered inside each partition, and shifted by the row counts of the
partitions before them. The numbered rows are checkpointed to the cluster's
checkpoint folder, so the counts and the numbers come from the same
materialised partitions even if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id packs (partition << 33) + row


def dense_rank_by(df: DataFrame, order: Sequence[Column], name: str = "rank",
                  partitions: int | None = None, eager: bool = True) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must
    be a total order, i.e. end with a unique key).

    With ``eager=False`` the numbering runs in the job that counts the rows
    per partition, which also checkpoints them; the numbers then read the
    same checkpointed partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=eager))
    # Per-partition row counts, like RDD.zipWithIndex: one small number per
    # partition comes back to the driver and goes out as broadcast offsets.
    sizes = dict(numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).collect())
    offsets, running = [], 0
    for part in range(n):
        offsets.append((part, running))
        running += sizes.get(part, 0)
    offsets = spark.createDataFrame(offsets, "_part int, _offset bigint")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_part", "_mono", "_offset"))
