"""Finds licence notices by the Dice coefficient of word bigrams.

Lines of a text are normalised and compared with known notices. Two texts can only reach a
given coefficient if their sizes are close, so lines that are too short or too long for
every notice are dropped first, and each line is only compared with notices of like size
that share a bigram with it. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import stager

LEAST_DICE = 0.8

# Usual notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)


def bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words; words are runs of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Inside the lambda the words are worked out once, not once per use.
    return F.get(F.transform(F.array(words), lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b)))), 0)


def find_licences(
    docs: DataFrame,
    notices: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_dice: float = LEAST_DICE,
) -> DataFrame:
    """One row per line that is a licence notice, with the notice closest to it.

    Columns: the id, ``line`` (from 0), ``licence``, ``dice`` and ``notice`` (the line).
    ``notices`` (licence, text) replaces the built-in ones. Of equally close notices the
    first licence by name is given. Missing and empty texts have no notice; repeated rows
    are reported as often as they occur.
    """
    if notices is None:
        notices = docs.sparkSession.createDataFrame(NOTICES, "licence string, text string")
    known = notices.select("licence", bigrams(F.col("text")).alias("_all")).distinct()
    known = known.select(
        "licence", F.xxhash64("_all").alias("_notice"), F.size("_all").alias("_size"), F.explode("_all").alias("_pair"))
    # Staged, so that its size is known: a few notices are broadcast, a large table isn't.
    known = stager(docs.sparkSession, "notices")(known)
    # 2 min / (a + b) >= d: the sizes differ by this factor at most.
    factor = (2 - least_dice) / least_dice
    bounds = known.agg(F.min("_size") / factor, F.max("_size") * factor).first()
    lines = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("_id"),
        F.posexplode(F.split(text_column, r"\r\n|\n|\r")).alias("line", "notice"))
    # A line of n bigrams has at least 2n + 1 characters.
    lines = lines.where(F.length("notice") > 2 * (bounds[0] or 0)).withColumn("_pairs", bigrams(F.col("notice")))
    lines = lines.where(F.size("_pairs").between(bounds[0] or 0, bounds[1] or 0))
    pairs = lines.select("_row", "line", F.size("_pairs").alias("_n"), "_id", "notice", F.explode("_pairs").alias("_pair"))
    alike = pairs.join(known, "_pair").where(
        (F.col("_n") <= F.col("_size") * factor) & (F.col("_size") <= F.col("_n") * factor))
    scores = alike.groupBy("_row", "line", "licence", "_notice").agg(
        F.first("_id").alias("_id"), F.first("notice").alias("notice"),
        (2 * F.count("*") / (F.first("_n") + F.first("_size"))).alias("dice"))
    best = scores.where(F.col("dice") >= least_dice).groupBy("_row", "line").agg(
        F.min(F.struct((-F.col("dice")).alias("d"), "licence", "_id", "notice")).alias("_best"))
    return best.select(
        F.col("_best._id").alias(id_column), "line", F.col("_best.licence").alias("licence"),
        (-F.col("_best.d")).alias("dice"), F.col("_best.notice").alias("notice"))
