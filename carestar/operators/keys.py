"""Row numbering without a single-task window.

A global ``row_number()`` sorts every row in one task. Both operators here number rows
in bounded buckets instead and add per-bucket offsets taken from a small count table,
so the work spreads over the cluster and the only unpartitioned step runs over one row
per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per numbering bucket; caps the rows one window task sorts.
DEFAULT_BUCKET_SIZE = 1 << 16
# Blocks of 2 ** ROW_BLOCK_BITS successive rows may share one difference between row number and id.
ROW_BLOCK_BITS = 10


def _bucket_offsets(counts: DataFrame, bucket: str, n: str) -> DataFrame:
    """Exclusive running sum of bucket sizes, over the small per-bucket table."""
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket, F.coalesce(F.sum(n).over(w), F.lit(0)).alias("_offset"))


def dense_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    base: int | Column = 0,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add ``id_col`` = base + 1.. in ``order``, gap-free, whatever the partitioning.

    ``order`` must be unique per row; its first column must be integral, since buckets
    are ranges of it.
    """
    first = order[0]
    with_bucket = df.withColumn("_bucket", F.floor(F.col(first) / F.lit(bucket_size)))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _bucket_offsets(counts, "_bucket", "_n")
    w = Window.partitionBy("_bucket").orderBy(*order)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        with_bucket.withColumn("_rn", F.row_number().over(w))
        .join(offsets, "_bucket")
        .withColumn(id_col, (base_col + F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def attach_ids(
    rows: DataFrame, ids: DataFrame, row: str, id_col: str, stage: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """``rows`` with the id that ``ids`` has for each ``row``, leaving most rows where they are.

    ``ids`` has every value of ``row`` once, both integral. Where ids rise in step with ``row``,
    as they do for records stored in file order, one difference serves a whole block of rows. A
    small table of those goes to all tasks. The ids of other blocks are joined row by row.
    ``stage`` writes a DataFrame under a name and returns it read back.
    """
    ids = ids.select(row, id_col, F.shiftright(row, ROW_BLOCK_BITS).alias("_block"))
    shift = F.col(id_col) - F.col(row)
    blocks = ids.groupBy("_block").agg(F.min(shift).alias("_shift"), F.max(shift).alias("_largest"))
    steady = stage(blocks.where("_shift = _largest").select("_block", "_shift"), "steady-ids")
    # As a stored table its size is known, so a small one doesn't make the rows move either.
    others = stage(ids.join(F.broadcast(steady), "_block", "left_anti").select(row, F.col(id_col).alias("_id")), "other-ids")
    return (
        rows.withColumn("_block", F.shiftright(row, ROW_BLOCK_BITS))
        .join(F.broadcast(steady), "_block", "left")
        .join(others, row, "left")
        .withColumn(id_col, F.coalesce(F.col(row) + F.col("_shift"), F.col("_id")))
        .drop("_block", "_shift", "_id")
    )


def file_ordinals(scan: DataFrame, ordinal_col: str = "ordinal") -> DataFrame:
    """Number rows of a file scan 1..N by file name, then position in the file.

    ``scan`` must carry ``_file``, ``_block`` (split start) and ``_row_id``
    (``monotonically_increasing_id()`` taken right at the scan, before any shuffle).
    Within one split the ids increase by one per row, so position = id - min id of the
    split; splits are ordered by (file, start) and offset by a running sum of their
    sizes over the small per-split table.
    """
    splits = scan.groupBy("_file", "_block").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first_id", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return (
        scan.join(offsets, ["_file", "_block"])
        .withColumn(ordinal_col, (F.col("_row_id") - F.col("_first_id") + F.col("_offset") + 1).cast("long"))
        .drop("_file", "_block", "_row_id", "_first_id", "_offset")
    )
