"""Record linkage: which keys stand for the same person, judged by everything but the key.

Candidate pairs come from several blocking keys (first name, last name, phone), so that one
wrong or missing value doesn't hide a pair. Each pair is compared attribute by attribute.
How much an agreement is worth is learned from the pairs themselves, without examples, by
expectation maximisation over three classes: one person, a household and strangers. A shared
phone then counts for little, because households share theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.text import strip
from carestar.operators.graph import linked_components

# Words within a name that aren't a name of their own.
NAME_PARTICLES = ("van", "null")
ATTRIBUTES = ("first", "last", "phone", "zip", "age", "gender", "race", "birthdate")
NEIGHBOURS = 10  # keys that a key is compared with per block; all of them in blocks up to this size
LARGE_BLOCK = 1_000  # keys beyond which a block is split by the first letters of the other name
RARE_NAME = 4  # keys that share a name at most, for its agreement to count as a rare one
MATCH_FROM = 0.9  # probability from which two keys are taken for one person


def name_words(name: Column) -> Column:
    """The words of a name in lower case, without particles; a hyphen separates words too."""
    words = F.split(F.lower(strip(name)), r"[\s\-]+")
    return F.filter(words, lambda w: (w != "") & ~w.isin(*NAME_PARTICLES))


def person_attributes(rows: DataFrame) -> DataFrame:
    """One row per ``key`` with the fullest names and one value of every other attribute.

    ``rows`` has ``key``, ``name`` (first and last name together) and the other attributes as
    text, ``age`` as a number. Keys on many rows are reduced before the shuffle.
    """
    words = name_words(F.col("name"))
    fullest = lambda c: F.max(F.when(c.isNotNull(), F.struct(F.char_length(c).alias("n"), c.alias("v"))))["v"]
    return rows.where("key is not null").groupBy("key").agg(
        fullest(F.get(words, F.lit(0))).alias("first"), fullest(F.get(words, F.lit(1))).alias("last"),
        *(F.max(c).alias(c) for c in ATTRIBUTES[2:]))


def _candidates(people: DataFrame) -> DataFrame:
    """(a, b): pairs of different people rows that are neighbours in some block."""
    person = F.struct("key", *ATTRIBUTES, "first_keys", "last_keys")
    blocks = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), F.coalesce(other, F.lit("")).alias("other"))
                       for kind, value, other in (("first", "first", "last"), ("last", "last", "first"), ("phone", "phone", "first"))))
    rows = people.select(person.alias("a"), F.explode(F.filter(blocks, lambda b: b["value"].isNotNull())).alias("_b")).select("a", "_b.*")
    large = rows.groupBy("kind", "value").agg(F.count("*").alias("_n")).where(F.col("_n") > LARGE_BLOCK)
    rows = rows.join(large, ["kind", "value"], "left").withColumn("_part", F.when(F.col("_n").isNotNull(), F.substring("other", 1, 2)))
    near = Window.partitionBy("kind", "value", "_part").orderBy("other", "a.phone", "a.zip", "a.key").rowsBetween(1, NEIGHBOURS)
    pairs = rows.select("a", F.collect_list("a").over(near).alias("_near")).select("a", F.explode("_near").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _levels(a: Column, b: Column) -> list[Column]:
    """How far each attribute of a pair agrees, from 0; null where either value is missing."""
    def name(c: str) -> Column:
        x, y = a[c], b[c]
        rare = F.greatest(a[f"{c}_keys"], b[f"{c}_keys"]) <= RARE_NAME
        return F.when(x == y, F.when(rare, 3).otherwise(2)).when(
            x.startswith(y) | y.startswith(x) | (F.levenshtein(x, y, 1) >= 0), 1).when(x != y, 0)

    return [name("first"), name("last"), (a["phone"] == b["phone"]).cast("int"), (a["zip"] == b["zip"]).cast("int"),
            (F.abs(a["age"] - b["age"]) <= 1).cast("int"), *((a[c] == b[c]).cast("int") for c in ATTRIBUTES[5:])]


def match_probabilities(levels: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Probability that pairs with each pattern of ``levels`` are of one person.

    ``levels`` has a row per pattern, the first name's in its first column, and -1 for a missing
    comparison, which tells nothing. Expectation maximisation learns three classes. It starts
    from one person agreeing in everything, a household in all but the first name, and
    strangers in nothing.
    """
    agrees = [np.linspace(0.1, 1, h + 1) / np.linspace(0.1, 1, h + 1).sum() for h in levels.max(axis=0, initial=0)]
    differs = [a[::-1] for a in agrees]
    classes = [[a.copy() for a in start] for start in (agrees, [differs[0], *agrees[1:]], differs)]
    shares, probability = np.full(3, 1 / 3), np.zeros((3, len(levels)))
    for _ in range(rounds):
        weight = np.repeat(np.log(shares)[:, None], len(levels), axis=1)
        for of_class, tables in zip(weight, classes):
            for c, table in enumerate(tables):
                known = levels[:, c] >= 0
                of_class[known] += np.log(table)[levels[known, c]]
        before, probability = probability, np.exp(weight - np.logaddexp.reduce(weight, axis=0))
        shares = np.average(probability, axis=1, weights=counts) + 1e-9
        for of_class, tables in zip(probability * counts, classes):
            for c, table in enumerate(tables):
                known = levels[:, c] >= 0
                table[:] = np.bincount(levels[known, c], of_class[known], len(table)) + 0.01
                table /= table.sum()
        if np.abs(probability - before).max() < 1e-6:
            break
    return probability[0]


def match_people(rows: DataFrame, stage: Callable[[DataFrame], DataFrame], match_from: float = MATCH_FROM) -> DataFrame:
    """(key, person): the smallest of all keys that are judged to be the same person.

    ``rows`` as for ``person_attributes``; ``stage`` writes a DataFrame to a shared folder and
    returns it read back. Of the pairs, only the number of each comparison pattern reaches the
    driver, a table whose size doesn't depend on the data.
    """
    people = stage(person_attributes(rows))
    for name in ("first", "last"):
        holders = people.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias(f"{name}_keys"))
        people = people.join(holders, name, "left")
    pairs = _candidates(people)
    names = [f"_{c}" for c in ATTRIBUTES]
    compared = stage(pairs.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), *(
        F.coalesce(level, F.lit(-1)).alias(n) for n, level in zip(names, _levels(F.col("a"), F.col("b"))))))
    patterns: Sequence = compared.groupBy(*names).agg(F.count("*").alias("pairs")).orderBy(*names).collect()
    if not patterns:
        return people.select("key", F.col("key").alias("person"))
    table = np.array([tuple(p) for p in patterns], np.int64)
    probability = match_probabilities(table[:, :-1], table[:, -1].astype(float))
    accepted = [tuple(map(int, t[:-1])) for t, p in zip(table, probability) if p >= match_from]
    chosen = people.sparkSession.createDataFrame(accepted, ", ".join(f"{n} int" for n in names))
    found = linked_components(compared.join(chosen, names, "left_semi").select("a", "b"), stage)
    return people.select("key").join(found.withColumnRenamed("node", "key"), "key", "left").select(
        "key", F.coalesce("component", "key").alias("person"))
