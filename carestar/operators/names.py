"""Merging of misspelled names into the spelling that is stored or used most.

Near spellings are found through an index of deletion variants: a name is listed under
itself and under each text that leaves out one of its characters. Two names that one typing
mistake sets apart share such a text, so a join on equal texts finds them all, and only these
few pairs are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import strip
from carestar.operators.graph import chain_ends


def name_key(name: Column | str) -> Column:
    """A name stripped and in lower case, with single spaces; null where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(strip(name)), r"(?U)[\s\x1c-\x1f]+", " "), F.lit(""))


def one_mistake_apart(a: Column, b: Column) -> Column:
    """Whether inserting, removing or replacing a character, or swapping two neighbours, makes them equal."""
    def swapped(at: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)),
                        F.substring(a, at + 2, F.char_length(a)))

    swaps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(a) - 1))
    return F.when(a == b, False).when(F.levenshtein(a, b, 1) >= 0, True).when(
        F.char_length(a) == F.char_length(b), F.exists(swaps, lambda at: swapped(at) == b)).otherwise(False)


def near_names(names: DataFrame) -> DataFrame:
    """(name, near) in both directions for all names that one typing mistake sets apart."""
    n, at = F.char_length("name"), F.sequence(F.lit(1), F.char_length("name"))
    without = F.transform(at, lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, n)))
    index = names.where(n > 0).select("name", F.explode(F.array_distinct(F.array_append(without, F.col("name")))).alias("_variant"))
    other = index.select(F.col("name").alias("near"), "_variant")
    pairs = index.join(other, "_variant").where(F.col("name") < F.col("near")).select("name", "near").distinct().where(
        one_mistake_apart(F.col("name"), F.col("near")))
    both = F.array(F.struct("name", "near"), F.struct(F.col("near").alias("name"), F.col("name").alias("near")))
    return pairs.select(F.explode(both).alias("_p")).select("_p.*")


def merge_names(names: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``names`` with the spelling that each one is merged into, ``merged_name``.

    ``names`` has each ``name`` once, with its ``mentions`` and whether it is ``stored``. A
    stored name stays. Any other leads to the best of itself and its near names: stored ones
    first, then the most mentioned, then the first by code point; and from there on.
    """
    names = stage(names)
    rank = lambda name: F.struct((~F.col("stored")).alias("new"), (-F.col("mentions")).alias("n"), F.col(name).alias("name"))
    ranked = names.select(F.col("name").alias("near"), rank("name").alias("_near"))
    best = near_names(names.select("name")).join(ranked, "near").groupBy("name").agg(F.min("_near").alias("_best"))
    links = names.where("not stored").join(best, "name").where(F.col("_best") < rank("name")).select(
        F.col("name").alias("node"), F.col("_best.name").alias("to"))
    ends = chain_ends(links, stage).toDF("name", "_end")
    return names.join(ends, "name", "left").select("name", "mentions", "stored", F.coalesce("_end", "name").alias("merged_name"))
