"""Which services and health topics go together in the same people."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import strip

LEAST_PERCENT = 2  # of all people with an item must have a combination


def _items(kind: str, cell: str) -> Column:
    """The comma items of a cell, each marked with its kind."""
    names = F.filter(F.transform(F.split(cell, ","), strip), lambda name: name != "")
    return F.transform(names, lambda name: F.concat(F.lit(f"{kind}: "), name))


def people_items(responses: DataFrame, activities: DataFrame) -> DataFrame:
    """(profile_id, items): the different services and topics of everyone who has any."""
    services = responses.select("profile_id", F.explode(_items("service", "services_provided")).alias("item"))
    topics = activities.select("profile_id", F.explode(_items("topic", "topics_of_interest")).alias("item"))
    return services.union(topics).where("profile_id is not null").groupBy("profile_id").agg(F.collect_set("item").alias("items"))


def frequent_combinations(baskets: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(items, people, share) for each combination of two or more items that enough people have.

    ``baskets`` has each person's different ``items`` and is read twice. Items are counted first;
    the baskets then go to tasks by item, each of which grows a prefix tree of its own, so no
    combination is built that isn't frequent. The limit is applied to whole counts at the end,
    because a rounded share could miss it by one person.
    """
    people = baskets.count()
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, least_percent / 100 - 1e-9)).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") * 100 >= least_percent * people)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("people"), (F.col("freq") / F.lit(people)).alias("share"))
