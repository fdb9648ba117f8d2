"""Analyses over feeds and the warehouse that go beyond the verification queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import parse as P
from carestar.functions import text as X
from carestar.operators.dimensions import PROFILE_ATTRIBUTES, profile_lookup
from carestar.plans.cleaning import RATINGS
from carestar.plans.reports import entry_shares


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    seq_col: str = "seq",
) -> DataFrame:
    """Number rows 1.. within each group in ``order``, without sorting a whole group in one task.

    ``bucket`` is an integral value that never decreases along ``order`` (such as the
    month of a timestamp). Rows are numbered within (group, bucket) pieces and shifted
    by the sizes of the group's earlier buckets, taken from a small count table, so a
    hot group is split across as many tasks as it has buckets.
    """
    g = list(group)
    with_b = df.withColumn("_b", bucket)
    counts = with_b.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_b", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*g, "_b").orderBy(*order)
    return (
        with_b.withColumn("_rn", F.row_number().over(w))
        .join(offsets, [*g, "_b"])
        .withColumn(seq_col, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_b", "_rn", "_off")
    )


def participant_history(responses: DataFrame, activities: DataFrame) -> DataFrame:
    """One ordered timeline of responses and activities per profile."""
    r = responses.where(F.col("profile_id").isNotNull()).select(
        "profile_id", F.lit("survey").alias("source"), F.col("response_id").alias("fact_id"),
        F.col("timestamp").alias("event_time"))
    a = activities.where(F.col("profile_id").isNotNull()).select(
        "profile_id", F.lit("activity").alias("source"), F.col("activity_id").alias("fact_id"),
        F.coalesce(F.col("date_of_activity").cast("timestamp_ntz"), F.col("timestamp")).alias("event_time"))
    events = r.unionByName(a)
    # Monthly buckets; null times sort last, so they take the largest bucket.
    bucket = F.coalesce(
        F.year("event_time") * 12 + F.month("event_time"), F.lit(2 ** 31 - 1)
    ).cast("long")
    return sequence_within(
        events, ["profile_id"],
        [F.col("event_time").asc_nulls_last(), F.col("source"), F.col("fact_id")], bucket,
    )


def vitals_change(activities: DataFrame) -> DataFrame:
    """Per profile with two or more measured activities: first, last and change of systolic."""
    m = activities.where(
        F.col("profile_id").isNotNull() & F.col("date_of_activity").isNotNull()
        & F.col("systolic_blood_pressure").isNotNull())
    order = F.struct("date_of_activity", "activity_id")
    agg = m.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("date_of_activity").alias("first_date"),
        F.max("date_of_activity").alias("last_date"),
        F.min_by("systolic_blood_pressure", order).alias("first_systolic"),
        F.max_by("systolic_blood_pressure", order).alias("last_systolic"),
    ).where(F.col("readings") >= 2)
    return agg.withColumn(
        "change", (F.col("last_systolic") - F.col("first_systolic")).cast("decimal(6,2)"))


def organization_engagement(orgs: DataFrame, activities: DataFrame, entries: DataFrame, links: DataFrame) -> DataFrame:
    """Per organization: activities, participants, linked time entries and their hour shares."""
    act = activities.where(F.col("organization_id").isNotNull()).groupBy(
        F.col("organization_id").alias("org_id")).agg(
        F.count(F.lit(1)).alias("activities"), F.count_distinct("profile_id").alias("participants"))
    shares = entry_shares(entries, links).where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        F.count_distinct("id").alias("time_entries"), F.sum("share").alias("hours"))
    return orgs.select("org_id", "org_name").join(act, "org_id", "left").join(shares, "org_id", "left").select(
        "org_id", "org_name",
        F.coalesce("activities", F.lit(0)).cast("long").alias("activities"),
        F.coalesce("participants", F.lit(0)).cast("long").alias("participants"),
        F.coalesce("time_entries", F.lit(0)).cast("long").alias("time_entries"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"),
    )


def billing_summary(entries: DataFrame) -> DataFrame:
    """Per project and month: entries, hours, billable hours and amounts, invoiced entries."""
    zero = F.lit(0).cast("decimal(38,2)")
    billable = F.coalesce(F.col("billable"), F.lit(False))
    return entries.groupBy("project", P.month_start(F.col("start_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("duration_decimal"), zero).cast("decimal(38,2)").alias("hours"),
        F.coalesce(F.sum(F.when(billable, F.col("duration_decimal"))), zero).cast("decimal(38,2)").alias("billable_hours"),
        F.coalesce(F.sum(F.when(billable, F.col("billable_amount_usd"))), zero).cast("decimal(38,2)").alias("billed_amount"),
        F.count_if(F.coalesce(F.col("invoiced"), F.lit(False))).cast("long").alias("invoiced_entries"),
    )


def tag_pairs(tags: Column) -> Column:
    """Unordered pairs (a < b) of the distinct non-empty tags of one entry's list."""
    uniq = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != F.lit(""))))
    return F.flatten(F.transform(
        uniq,
        lambda a, i: F.transform(F.slice(uniq, i + 2, F.greatest(F.size(uniq) - i - 1, F.lit(0))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
    ))


def tag_cooccurrence(entries: DataFrame) -> DataFrame:
    """How many entries carry each unordered pair of different tags."""
    pairs = entries.select(F.explode(tag_pairs(X.split_list(X.null_tokens("tags")))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("entries"))


def staff_hours_by_month(entries: DataFrame) -> DataFrame:
    """Hours per staff email and month from raw time entries with a valid date and duration."""
    start = P.parse_date(X.null_tokens("start_date"), P.MMDDYYYY)
    hours = P.to_number(X.null_tokens("duration_decimal"))
    rows = entries.select(
        F.lower(X.strip("email")).alias("staff_email"), P.month_start(start).alias("month"), hours.alias("hours"),
    ).where(F.col("month").isNotNull() & F.col("hours").isNotNull())
    return rows.groupBy("staff_email", "month").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours").cast("decimal(38,2)").alias("hours"))


def duplicate_records(feed: DataFrame, feed_name: str) -> DataFrame:
    """Records equal in every column but record_no and export_id to an earlier record.

    Records are compared by a digest of their content, so a feed that is mostly copies moves no
    texts between tasks. The first record of each group of copies is a partial aggregate, so a
    group holding a large share of the feed costs one row per map task; the join back to the
    copies is the only step that sees such a group whole, and adaptive execution splits its
    skewed side.
    """
    content = [c for c in feed.columns if c not in ("record_no", "export_id")]
    records = feed.select("record_no", "export_id", X.content_key(content).alias("_content"))
    firsts = records.groupBy("_content").agg(
        F.min("record_no").alias("first_record_no"), F.count("*").alias("_n")).where("_n > 1")
    return records.join(firsts, "_content").where("record_no > first_record_no").select(
        F.lit(feed_name).alias("feed"), "record_no", "export_id", "first_record_no")


def late_records(events: DataFrame, exports: DataFrame, feed_name: str) -> DataFrame:
    """Records whose event date falls before the window start of the export they came in."""
    e = events.where(F.col("event_date").isNotNull())
    x = exports.select("export_id", "period_start")
    return e.join(x, "export_id").where(F.col("event_date") < F.col("period_start")).select(
        F.lit(feed_name).alias("feed"), "record_no", "export_id", "event_date",
        F.datediff("period_start", "event_date").alias("days_late"))


def ratings_before_after_activity(responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Per profile and self-rating: mean rating up to the first activity and after it.

    Only ratings from 1 to 5 count, and only where there is one on each side.
    """
    joined = activities.where("profile_id is not null and date_of_activity is not null").groupBy("profile_id").agg(
        F.min("date_of_activity").alias("first_activity"))
    ratings = responses.select("profile_id", F.to_date("timestamp").alias("_day"), *RATINGS).join(joined, "profile_id").select(
        "profile_id", "first_activity", (F.col("_day") <= F.col("first_activity")).alias("_before"), *RATINGS,
    ).unpivot(["profile_id", "first_activity", "_before"], list(RATINGS), "question", "_rating")
    before, rating = F.col("_before"), F.col("_rating")
    return ratings.where(rating.between(1, 5)).groupBy("profile_id", "question", "first_activity").agg(
        F.count_if(before).alias("ratings_before"), F.count_if(~before).alias("ratings_after"),
        F.avg(F.when(before, rating)).alias("mean_before"), F.avg(F.when(~before, rating)).alias("mean_after"),
    ).where("ratings_before > 0 and ratings_after > 0").select(
        "profile_id", "question", "first_activity", "ratings_before", "ratings_after", "mean_before", "mean_after")


def overlapping_entries(entries: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stretches of time in which a staff member logged two or more entries at once.

    Copies of an entry count once. An entry opens a new stretch if everything before it has
    ended. That is worked out per staff member and day; what earlier days leave open comes
    from a table with one row per day, so a busy staff member is spread over many tasks.
    """
    content = [c for c in entries.columns if c not in ("record_no", "export_id")]
    start, end = (P.combine_date_time(X.null_tokens(f"{side}_date"), X.null_tokens(f"{side}_time")) for side in ("start", "end"))
    cells = ("email", "start_date", "start_time", "end_date", "end_time")
    spans = stage(entries.select(*cells, X.content_key(content).alias("_content")).distinct().select(
        F.lower(X.strip("email")).alias("staff_email"), start.alias("_start"), end.alias("_end"),
    ).where("staff_email is not null and _start < _end").withColumn("_day", F.to_date("_start")))

    by_day = Window.partitionBy("staff_email", "_day").orderBy("_start")
    earlier_days = Window.partitionBy("staff_email").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    def from_earlier_days(df: DataFrame, column: str, name: str) -> DataFrame:
        days = df.groupBy("staff_email", "_day").agg(F.max(column).alias("_last"))
        return df.join(days.select("staff_email", "_day", F.max("_last").over(earlier_days).alias(name)), ["staff_email", "_day"])

    ended = F.greatest(F.max("_end").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), "_open_until")
    opened = from_earlier_days(spans, "_end", "_open_until").withColumn(
        "_opens", F.when(F.coalesce(F.col("_start") >= ended, F.lit(True)), F.col("_start")))
    stretches = from_earlier_days(opened, "_opens", "_opened_before").withColumn(
        "stretch_start", F.coalesce(F.max("_opens").over(by_day), "_opened_before"))
    seconds = P.wall_seconds(F.col("_end")) - P.wall_seconds(F.col("_start"))
    found = stretches.groupBy("staff_email", "stretch_start").agg(
        F.max("_end").alias("stretch_end"), F.count("*").alias("entries"), F.sum(seconds).alias("_logged")).where("entries > 1")
    span = P.wall_seconds(F.col("stretch_end")) - P.wall_seconds(F.col("stretch_start"))
    return found.select(
        "staff_email", "stretch_start", "stretch_end", "entries", (F.col("_logged") / 3600).alias("logged_hours"),
        ((F.col("_logged") - span) / 3600).alias("excess_hours"))


def profile_versions(stored: DataFrame, forms: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every state that a profile went through as activity exports were applied in turn.

    ``stored`` has the profiles before the first export, ``profiles`` the ids of all.
    ``forms`` has ``key``, ``export_id``, ``record_no`` and the attributes. They are reduced to one row per
    person and export before the shuffle, so that a key on many forms stays small.
    """
    latest = [F.max_by(a, F.when(F.col(a).isNotNull(), F.col("record_no"))).alias(a) for a in PROFILE_ATTRIBUTES]
    changes = forms.where("key is not null").groupBy("key", "export_id").agg(*latest)
    lookup = profile_lookup(profiles)
    changes = changes.join(lookup, changes["key"] == lookup["_key"])
    states = stored.withColumn("export_id", F.lit(None).cast("long")).select("profile_id", "export_id", *PROFILE_ATTRIBUTES)
    states = states.unionByName(changes.select(states.columns))

    order = Window.partitionBy("profile_id").orderBy(F.col("export_id").asc_nulls_first())
    states = states.select("profile_id", "export_id", F.struct(
        *[F.last(a, ignorenulls=True).over(order).alias(a) for a in PROFILE_ATTRIBUTES]).alias("_state"))
    changed = states.withColumn("_before", F.lag("_state").over(order)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return changed.select(
        "profile_id", F.row_number().over(order).alias("version"), F.col("export_id").alias("from_export_id"),
        F.lead("export_id").over(order).alias("to_export_id"), "_state.*")
