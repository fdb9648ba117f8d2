"""Groups of at least k rows, as fine as possible, so that a table of them identifies nobody.

All rows start as one group. In every round each group that can be cut is cut once, between
two neighbouring values of one column, so that both parts keep at least k rows. Groups are
therefore boxes of value ranges, and no row of one fits the ranges of another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(cells: DataFrame, name: str) -> Column:
    """A value as text that sorts like the value, with null before all others."""
    value = F.col(name)
    if isinstance(cells.schema[name].dataType, T.IntegralType):
        value = F.lpad((value.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def _best_cuts(cells: DataFrame, count: str, least: int) -> DataFrame:
    """(group, _cut) for every group that can be cut: the column and last lower value of its most even cut.

    Rows are counted per group, column and value before any window, which then goes over the
    distinct values of one column in one group.
    """
    values = cells.select("group", count, F.posexplode("_values").alias("column", "value")).groupBy("group", "column", "value").agg(
        F.sum(count).alias("_n"))
    of_column = Window.partitionBy("group", "column")
    sides = values.withColumn("_lower", F.sum("_n").over(of_column.orderBy("value"))).withColumn(
        "_smaller", F.least(F.col("_lower"), F.sum("_n").over(of_column) - F.col("_lower")))
    return sides.where(F.col("_smaller") >= least).groupBy("group").agg(
        F.max_by(F.struct("column", "value"), F.struct("_smaller", -F.col("column"), "value")).alias("_cut"))


def smallest_groups(
    cells: DataFrame, columns: Sequence[str], count: str, least: int, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``cells`` with their ``group``, each of which stands for at least ``least`` rows.

    ``cells`` has one row per combination of ``columns``, whole numbers or text, and says in
    ``count`` how many rows it stands for; a very common combination is one row too. No group can
    be cut between two neighbouring values of a column into two that are large enough. If all
    rows together are too few, there are no groups. ``stage`` writes a DataFrame to a shared
    folder and returns it read back.
    """
    open_ = stage(cells.select("*", F.array(*(_as_text(cells, c) for c in columns)).alias("_values"), F.lit("").alias("group")))
    if (open_.agg(F.sum(count)).first()[0] or 0) < least:
        return open_.drop("_values").limit(0)
    found = None
    while True:
        marked = stage(open_.join(_best_cuts(open_, count, least), "group", "left"))
        whole = marked.where("_cut is null").drop("_cut", "_values")
        found = whole if found is None else found.union(whole)
        upper = F.get("_values", F.col("_cut.column")) > F.col("_cut.value")
        open_ = marked.where("_cut is not null").withColumn(
            "group", F.concat("group", F.when(upper, "1").otherwise("0"))).drop("_cut").select(open_.columns)
        if open_.isEmpty():
            return found
