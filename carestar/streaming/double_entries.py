"""Warnings of time entries that overlap one already received, while timesheet exports stream in.

Every micro-batch adds its entries to a stored history, laid out by batch and month, and is
compared with that history in its own months only. An entry may thus arrive months after its
date and still be compared, while a usual export reads a few months, not everything before it.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestar.functions import parse as P
from carestar.functions import text as X
from carestar.sources.feeds import TIMESHEET
from carestar.streaming.exports import _batch_ids, _start, _write_batch, export_stream, kept

HISTORY_SCHEMA = (
    "content string, staff_email string, start timestamp_ntz, end timestamp_ntz, export_id bigint, record_no bigint, "
    "month int, batch_id bigint"
)
WARNING_SCHEMA = "record_no bigint, export_id bigint, staff_email string, overlaps bigint, first_record_no bigint"
ARRIVAL = ["batch_id", "export_id", "record_no"]  # the order in which entries arrived
OVERLAP_SCHEMA = (
    "export_id bigint, record_no bigint, staff_email string, overlaps bigint, "
    "first_batch_id bigint, first_export_id bigint, first_record_no bigint"
)


def entry_months(entries: DataFrame) -> DataFrame:
    """One row per different time entry and month that it touches; of copies the first to arrive stays.

    Entries without a valid start and a later end are left out.
    """
    content = [c for c in entries.columns if c not in ("record_no", "export_id")]
    start, end = (P.combine_date_time(X.null_tokens(f"{side}_date"), X.null_tokens(f"{side}_time")) for side in ("start", "end"))
    found = entries.select(
        F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256).alias("content"), F.struct(
            "export_id", "record_no", F.lower(X.strip("email")).alias("staff_email"), start.alias("start"), end.alias("end")).alias("_e"),
    ).groupBy("content").agg(F.min("_e").alias("_e")).where("_e.start < _e.end").select("content", "_e.*")
    # An entry that ends at midnight doesn't touch the day that begins then.
    last = F.col("end") - F.expr("interval 1 microsecond")
    months = F.sequence(F.trunc("start", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return found.withColumn("_month", F.explode(months)).withColumn("month", F.year("_month") * 100 + F.month("_month")).drop("_month")


def earlier_overlaps(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per interval, how many before it in the arrays it overlaps, and the position of the first that it overlaps.

    The first may be the interval itself. An interval overlaps all that start before its end, less
    those that end by its start. Both are counted in halves, quarters and so on of the arrays, so the
    work grows with n log n even if every interval overlaps every other.
    """
    n = len(start)
    times = np.unique(np.concatenate([start, end]), return_inverse=True)[1]
    starts, ends, width = times[:n], times[n:], 2 * n
    position, count, first = np.arange(n), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for level in reversed(range(n.bit_length())):
        part = (position >> level) * width
        by_start, by_end = np.sort(part + starts), np.sort(part + ends)

        def overlaps(which: np.ndarray) -> np.ndarray:
            return np.searchsorted(by_start, which * width + ends) - np.searchsorted(by_end, which * width + starts, "right")

        own = position >> level
        count += np.where(own & 1, overlaps(own - (own & 1)), 0)
        first = 2 * first + (overlaps(2 * first) == 0)
    return count, first


def _overlaps_in_month(entries: pd.DataFrame, batch_id: int, month: int) -> pd.DataFrame:
    """Entries of the batch that overlap an earlier arrival, among one staff member's entries of a month."""
    entries = entries.sort_values(ARRIVAL, ignore_index=True)
    count, first = earlier_overlaps(entries["start"].to_numpy(), entries["end"].to_numpy())
    # Entries that began in an earlier month overlap each other since then and were counted there.
    carried = (entries["start"] < pd.Timestamp(month // 100, month % 100, 1)).to_numpy()
    entries["overlaps"] = count - np.where(carried, np.cumsum(carried) - 1, 0)
    for c in ARRIVAL:
        entries[f"first_{c}"] = entries[c].to_numpy()[first]
    return entries.loc[(entries["overlaps"] > 0) & (entries["batch_id"] == batch_id), [
        "export_id", "record_no", "staff_email", "overlaps", *(f"first_{c}" for c in ARRIVAL)]]


def warn_of_double_entries(batch: DataFrame, batch_id: int, history: str, output: str) -> None:
    """Store the new entries of a batch and a warning for each that overlaps an earlier arrival.

    A batch that is repeated after a restart replaces what it wrote before. Entries are compared
    per staff member and month; an overlap of several months counts in the month it begins.
    """
    spark = batch.sparkSession

    def stored(batches) -> DataFrame:
        return spark.read.schema(T.StructType.fromDDL(HISTORY_SCHEMA)).parquet(history).where(batches & F.col("month").isin(months))

    number = F.col("batch_id")
    with kept(entry_months(batch)) as entries:
        months = [m for (m,) in entries.select("month").distinct().collect()]
        new = entries
        if any(b < batch_id for b in _batch_ids(spark, history)):
            new = entries.join(stored(number < batch_id).select("content"), "content", "left_anti")
        new.write.mode("overwrite").partitionBy("month").parquet(os.path.join(history, f"batch_id={batch_id}"))

    found = stored(number <= batch_id).drop("content").groupBy("staff_email", "month").applyInPandas(
        lambda key, rows: _overlaps_in_month(rows, batch_id, int(key[1])), OVERLAP_SCHEMA)
    _write_batch(found.groupBy("record_no", "export_id", "staff_email").agg(
        F.sum("overlaps").alias("overlaps"), F.min(F.struct(*(f"first_{c}" for c in ARRIVAL))).alias("_first")).select(
        "record_no", "export_id", "staff_email", "overlaps", "_first.first_record_no"), output, batch_id)


def start_double_entry_warnings(spark: SparkSession, landing: str, checkpoint: str, history: str, output: str) -> StreamingQuery:
    """Warn of double entries in every export that has landed; goes on where the checkpoint ends."""
    return _start(export_stream(spark, landing, TIMESHEET), lambda batch, batch_id: warn_of_double_entries(
        batch, batch_id, history, output), checkpoint, "double_entries")


def double_entry_warnings(spark: SparkSession, output: str) -> DataFrame:
    """All warnings so far."""
    if not _batch_ids(spark, output):
        return spark.createDataFrame([], WARNING_SCHEMA)
    return spark.read.schema(T.StructType.fromDDL(WARNING_SCHEMA)).parquet(output).drop("batch_id")
