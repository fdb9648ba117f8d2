"""Key-resolution and load jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.parse import wall_clock
from carestar.functions import sql as S
from carestar.functions import text as X
from carestar.jobs.common import REPORT_LOAD_TIME, fresh_warehouse, loaded_warehouse
from carestar.operators.dimensions import (
    CHURCH,
    COMMUNITY_PARTNER,
    ORGANIZATION_COLUMNS,
    PROFILE_COLUMNS,
    attach_organization,
    organization_lookup,
    resolve_organizations,
)
from carestar.operators.keys import dense_ids
from carestar.plans.loads import FEED_ORDER, load_feeds
from carestar.plans.warehouse import TABLES
from carestar.session import scratch_path
from carestar.sources.feeds import (
    ACTIVITY,
    SURVEY,
    TIMESHEET,
    read_export_log,
    read_feed,
    read_prior_organizations,
    read_prior_profiles,
)


def _profiles(wh) -> DataFrame:
    return wh.table("profiles").select(*PROFILE_COLUMNS)


def resolve_organizations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The organization dimension after the timesheet and activity loads."""
    wh = loaded_warehouse(spark, data_dir, feeds=(TIMESHEET, ACTIVITY))
    return wh.table("organizations").select(*ORGANIZATION_COLUMNS)


def resolve_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile dimension after the survey load alone (minimal new profiles)."""
    return _profiles(loaded_warehouse(spark, data_dir, feeds=(SURVEY,)))


def enrich_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile dimension after the activity load alone (upserted attributes)."""
    return _profiles(loaded_warehouse(spark, data_dir, feeds=(ACTIVITY,)))


def attach_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded activity record with its person and organization keys."""
    wh = loaded_warehouse(spark, data_dir, feeds=(ACTIVITY,))
    return wh.table_with_load_id("mim").select("record_no", "profile_id", "organization_id")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids given to survey emails unseen before the survey load."""
    wh = loaded_warehouse(spark, data_dir, feeds=(SURVEY,))
    return wh.table_with_load_id("profiles").where(F.col("load_id").isNotNull()).select("email", "profile_id")


def _entity_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_no, position, name) per non-empty organization item of every time entry."""
    t = read_feed(spark, data_dir, TIMESHEET)
    return t.select(
        "record_no", F.posexplode(X.split_list(X.null_tokens("collaborated_entity"))).alias("position", "name")
    ).where(F.col("name") != F.lit(""))


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct organization items of time entries in order of first appearance."""
    items = _entity_items(spark, data_dir)
    first = items.groupBy(F.col("name").alias("item")).agg(F.min(F.struct("record_no", "position")).alias("f"))
    firsts = first.select("item", F.col("f.record_no").alias("first_record_no"), F.col("f.position").alias("first_position"))
    return dense_ids(firsts, ["first_record_no", "first_position"], "rank")


def value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (record_no, position, tag) row per tag occurrence of every time entry."""
    t = read_feed(spark, data_dir, TIMESHEET)
    return t.select("record_no", F.posexplode(X.split_list(X.null_tokens("tags"))).alias("position", "tag"))


def dimension_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization keys of every listed organization item, as one load of all entries."""
    items = _entity_items(spark, data_dir)
    orgs = resolve_organizations(
        read_prior_organizations(spark, data_dir), items, COMMUNITY_PARTNER, wall_clock(REPORT_LOAD_TIME)
    )
    return attach_organization(items, "name", orgs, "org_id").select("record_no", "position", "org_id")


def table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored organization keys of the affiliations named in activity forms."""
    a = read_feed(spark, data_dir, ACTIVITY)
    keys = a.select(X.blank_to_null(X.org_key("organization_affiliation")).alias("org_key")).where(
        F.col("org_key").isNotNull()).distinct()
    stored = read_prior_organizations(spark, data_dir)
    lookup = organization_lookup(stored.withColumn("org_name", X.org_key("org_name")))
    return keys.join(lookup, F.lower(keys["org_key"]) == lookup["_match"]).select("org_key", "org_id")


def load_timesheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """clockify_main after loading every timesheet export all-or-nothing."""
    return loaded_warehouse(spark, data_dir, feeds=(TIMESHEET,)).table("clockify_main")


def load_activity_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """mim after loading every activity export all-or-nothing."""
    return loaded_warehouse(spark, data_dir, feeds=(ACTIVITY,)).table("mim")


def load_survey_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """client_satisfaction after loading every survey export all-or-nothing."""
    return loaded_warehouse(spark, data_dir, feeds=(SURVEY,)).table("client_satisfaction")


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile dimension after the timesheet, activity and survey loads in order."""
    return _profiles(loaded_warehouse(spark, data_dir))


def resume_pending_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports the export log does not mark loaded; per export, its outcome.

    Outcomes are recorded in the warehouse's commit log after each feed's writes, so a
    rerun on the same warehouse skips every export that already has one.
    """
    log = read_export_log(spark, data_dir)
    pending = log.where(F.coalesce(F.col("load_status"), F.lit("")) != F.lit("loaded")).select("export_id", "feed")
    wh = fresh_warehouse(spark, data_dir)
    load_feeds(wh, data_dir, FEED_ORDER, load_time=REPORT_LOAD_TIME, exports=pending.select("export_id"))
    outcomes = wh.commits().where(F.col("export_id").isNotNull()).select("export_id", "status", "fact_rows")
    # An export file without records loads trivially: nothing to reject, nothing added.
    return pending.join(outcomes, "export_id", "left").select(
        "export_id", "feed", F.coalesce("status", F.lit("loaded")).alias("status"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))


# Warehouse tables each feed's load writes.
TABLES_OF_FEED = {
    TIMESHEET: ("organizations", "clockify_main", "clockify_tags", "clockify_entities"),
    ACTIVITY: ("organizations", "profiles", "mim"),
    SURVEY: ("profiles", "client_satisfaction"),
}


def all_or_nothing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and warehouse table, the rows that export added as readers see them."""
    wh = loaded_warehouse(spark, data_dir)
    added = None
    for name in TABLES:
        per = wh.table_with_load_id(name).where(F.col("load_id").isNotNull()).groupBy(
            F.col("load_id").alias("export_id")).agg(F.count(F.lit(1)).alias("rows_added")).withColumn(
            "table_name", F.lit(name))
        added = per if added is None else added.unionByName(per)
    exports = wh.commits().where(F.col("export_id").isNotNull()).select("export_id").distinct()
    grid = exports.select("export_id", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    return grid.join(added, ["export_id", "table_name"], "left").select(
        "export_id", "table_name", F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations added by the full load with their default status and load time."""
    wh = loaded_warehouse(spark, data_dir)
    return wh.table_with_load_id("organizations").where(F.col("load_id").isNotNull()).select(
        "org_id", "org_status", "created_date")


# (relationship, child table, child key, parent table, parent key)
RELATIONSHIPS = (
    ("mim.profile_id", "mim", "profile_id", "profiles", "profile_id"),
    ("mim.organization_id", "mim", "organization_id", "organizations", "org_id"),
    ("client_satisfaction.profile_id", "client_satisfaction", "profile_id", "profiles", "profile_id"),
    ("clockify_tags.row_id", "clockify_tags", "row_id", "clockify_main", "id"),
    ("clockify_entities.row_id", "clockify_entities", "row_id", "clockify_main", "id"),
    ("clockify_entities.org_id", "clockify_entities", "org_id", "organizations", "org_id"),
)


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relationship, child rows whose non-null key has no parent."""
    out = None
    for rel, child, ck, parent, pk in RELATIONSHIPS:
        keys = tables[child].where(F.col(ck).isNotNull()).select(F.col(ck).alias("_k"))
        parents = tables[parent].select(F.col(pk).alias("_k"))
        n = keys.join(parents, "_k", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("orphans")).select(
            F.lit(rel).alias("relationship"), "orphans")
        out = n if out is None else out.unionByName(n)
    return out


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts of the six relationships after a full load."""
    wh = loaded_warehouse(spark, data_dir)
    return orphan_counts({t: wh.table(t) for t in TABLES})


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary and natural keys in the stored dimensions."""
    p = read_prior_profiles(spark, data_dir)
    o = read_prior_organizations(spark, data_dir)
    checks = (
        ("prior_profiles", "profile_id", p, F.col("profile_id").cast("string")),
        ("prior_profiles", "email", p, F.col("email")),
        ("prior_organizations", "org_id", o, F.col("org_id").cast("string")),
        ("prior_organizations", "org_name", o, F.lower("org_name")),
    )
    out = None
    for table, column, df, key in checks:
        d = df.where(key.isNotNull()).groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences")).where(
            F.col("occurrences") > 1).select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                                             "key_value", "occurrences")
        out = d if out is None else out.unionByName(d)
    return out


def append_exports(df: DataFrame, target: str, export_col: str = "export_id") -> DataFrame:
    """Append each export's rows to the Parquet table at ``target``, one append per export.

    ``df`` is read once and laid out by export in a shared folder; each append then reads its
    own export alone. Exports go in ``export_col`` order, columns are matched to the stored
    table by name, and earlier files are never rewritten. Only the export ids (one small value
    per export file) reach the driver. Returns the stored table read back.
    """
    spark = df.sparkSession
    by_export = scratch_path(spark, "exports")
    df.withColumn("_export", F.col(export_col)).write.partitionBy("_export").parquet(by_export)
    schema = T.StructType([*df.schema.fields, T.StructField("_export", df.schema[export_col].dataType)])
    rows = spark.read.schema(schema).parquet(by_export)
    stored_columns = df.columns
    for (export_id,) in rows.select("_export").distinct().orderBy("_export").collect():
        rows.where(F.col("_export") == F.lit(export_id)).select(*stored_columns).write.mode("append").parquet(target)
        stored_columns = spark.read.parquet(target).columns
    return spark.read.schema(df.schema).parquet(target)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey exports appended one by one to a new stored table, read back."""
    return append_exports(read_feed(spark, data_dir, SURVEY), scratch_path(spark, "survey-appends"))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements of what some jobs above return, over the raw tables by name; tests.

REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT {S.lit(t)} AS table_name, {S.lit(k)} AS key_column, {e} AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {e} IS NOT NULL GROUP BY {e} HAVING count(*) > 1"
    for t, k, e in (
        ("prior_profiles", "profile_id", "CAST(profile_id AS VARCHAR)"), ("prior_profiles", "email", "email"),
        ("prior_organizations", "org_id", "CAST(org_id AS VARCHAR)"), ("prior_organizations", "org_name", "lower(org_name)"),
    )
)

def _cell_list(column: str) -> str:
    cell = S.null_tokens(S.q(column))
    return f"CASE WHEN {cell} IS NULL THEN []::VARCHAR[] ELSE list_transform(string_split({cell}, ','), lambda x: {S.strip('x')}) END"


TAG_BRIDGE_SQL = (
    f"SELECT record_no, position, tag FROM (SELECT record_no, "
    f"unnest(generate_series(0, len({_cell_list('tags')}) - 1)) AS position, unnest({_cell_list('tags')}) AS tag "
    f"FROM timesheet_entries) WHERE tag IS NOT NULL"
)

_ENTITY_ITEMS = (
    f"SELECT record_no, position, name FROM (SELECT record_no, "
    f"unnest(generate_series(0, len({_cell_list('collaborated_entity')}) - 1)) AS position, "
    f"unnest({_cell_list('collaborated_entity')}) AS name FROM timesheet_entries) WHERE name <> ''"
)
FIRST_SEEN_ORGANIZATIONS_SQL = (
    f"SELECT item, first_record_no, first_position, "
    f"CAST(row_number() OVER (ORDER BY first_record_no, first_position) AS BIGINT) AS rank FROM ("
    f"SELECT name AS item, record_no AS first_record_no, position AS first_position, "
    f"row_number() OVER (PARTITION BY name ORDER BY record_no, position) AS rn FROM ({_ENTITY_ITEMS})"
    f") WHERE rn = 1"
)

_AFFILIATION = f"nullif({S.strip(S.null_tokens(S.q('organization_affiliation')))}, '')"
STORED_ORGANIZATION_KEYS_SQL = (
    f"SELECT k.org_key, o.org_id FROM (SELECT DISTINCT {_AFFILIATION} AS org_key FROM activity_records "
    f"WHERE {_AFFILIATION} IS NOT NULL) k JOIN (SELECT lower(org_name) AS m, min(org_id) AS org_id "
    f"FROM prior_organizations GROUP BY lower(org_name)) o ON lower(k.org_key) = o.m"
)

def _survey_load_sql() -> str:
    """Accepted survey rows with ids, and the profiles the survey load leaves (as CTEs)."""
    from carestar.plans.cleaning import RATINGS
    from carestar.sources.feeds import SURVEY_COLUMNS

    c = S.q
    ts = S.timestamp(c("timestamp"), *S.MDY_HMS)
    interest = c("survey_interest")
    med = c("medical_needs_met")
    is_bit = f"(lower({med}) IN ('yes', 'no', 'true', 'false') OR {S.is_number(med)})"
    bad = " OR ".join([
        f"{ts} IS NULL",
        f"{interest} IS NULL OR lower({interest}) NOT IN ('yes', 'no')",
        *[S.int_violation(c(r)) for r in RATINGS],
        f"({med} IS NOT NULL AND NOT {is_bit})",
    ])
    cells = ", ".join(f"{S.null_tokens(c(col))} AS {c(col)}" for col in SURVEY_COLUMNS)
    return (
        f"raw AS (SELECT record_no, export_id, {cells} FROM survey_responses), "
        f"checked AS (SELECT *, coalesce({bad}, false) AS bad FROM raw), "
        f"accepted AS (SELECT * FROM checked WHERE export_id NOT IN (SELECT export_id FROM checked WHERE bad)), "
        f"keyed AS (SELECT *, {S.person_key(c('email_address'), X.PLACEHOLDER_EMAILS)} AS k, "
        f"CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS fn, "
        f"CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) END AS ln FROM accepted), "
        f"stored AS (SELECT email AS k, min(profile_id) AS pid FROM prior_profiles GROUP BY email), "
        f"firsts AS (SELECT k, fn, ln, record_no, row_number() OVER (PARTITION BY k ORDER BY record_no) AS rn "
        f"FROM keyed WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM stored)), "
        f"added AS (SELECT k, fn, ln, (SELECT coalesce(max(profile_id), 0) FROM prior_profiles) "
        f"+ row_number() OVER (ORDER BY record_no) AS pid FROM firsts WHERE rn = 1), "
        f"ids AS (SELECT k, pid FROM stored UNION ALL SELECT k, pid FROM added)"
    )


def _to_bit(col: str) -> str:
    x = S.q(col)
    v = S.number(x)
    return (f"(CASE WHEN lower({x}) IN ('yes', 'true') THEN true WHEN lower({x}) IN ('no', 'false') THEN false "
            f"WHEN {S.is_number(x)} THEN ({v} IS NULL OR {v} <> 0) END)")


def _survey_fact_sql() -> str:
    from carestar.plans.cleaning import RATINGS, SURVEY_NARRATIVES

    c = S.q
    ratings = {r: f"{S.int_exact(c(r))} AS {r}" for r in RATINGS}
    narratives = dict(zip(RATINGS, SURVEY_NARRATIVES))
    rating_cols = ", ".join(f"{ratings[r]}, {c(narratives[r])}" for r in RATINGS)
    return (
        f"WITH {_survey_load_sql()} "
        f"SELECT CAST(row_number() OVER (ORDER BY record_no) AS BIGINT) AS response_id, ids.pid AS profile_id, "
        f"{S.timestamp(c('timestamp'), *S.MDY_HMS)} AS {c('timestamp')}, "
        f"{S.timestamp(c('date_previous_doctor_visit'), *S.MDY)} AS date_previous_doctor_visit, services_provided, "
        f"{rating_cols}, overall_impression, {_to_bit('medical_needs_met')} AS medical_needs_met, "
        f"{S.boolean(c('provider_expectations'), 'yes', 'no')} AS provider_expectations, medical_needs_met_narrative, "
        f"{S.boolean(c('outreach_support'), 'yes', 'no')} AS outreach_support, outreach_support_narrative, "
        f"grooming_program_member, exercise_program_member, "
        f"{S.boolean(c('clinical_trial_interest'), 'maybe', 'not interested')} AS clinical_trial_interest, "
        f"{S.boolean(c('survey_interest'), 'yes', 'no')} AS survey_interest "
        f"FROM keyed LEFT JOIN ids USING (k)"
    )


# The satisfaction fact after loading every survey export, each all-or-nothing.
SURVEY_FACT_SQL = _survey_fact_sql()

# The person dimension after the survey load alone: stored rows as they were, plus one
# minimal profile per unseen email with the names of its first response.
SURVEY_PROFILES_SQL = (
    f"WITH {_survey_load_sql()} "
    f"SELECT profile_id, email, first_name, last_name, phone_number, age, gender, race, zip_code FROM prior_profiles "
    f"UNION ALL SELECT pid, k, fn, ln, NULL, NULL, NULL, NULL, NULL FROM added"
)

def _activity_load_sql() -> tuple[str, str]:
    """(CTEs of the accepted activity rows, people and organizations; fact SELECT)."""
    from carestar.plans.cleaning import ACTIVITY_FACT_LIMITS, ACTIVITY_SENTINELS, VITALS
    from carestar.sources.feeds import ACTIVITY_COLUMNS

    c = S.q

    def cell(col: str) -> str:
        inner = S.null_tokens(c(col))
        return f"(CASE WHEN {inner} IN {S.in_list(ACTIVITY_SENTINELS)} THEN NULL ELSE {inner} END)"

    ts = S.timestamp(c("timestamp"), *S.MDY_HMS)
    day = S.timestamp(c("date_of_activity"), *S.MDY)
    overflow = [
        f"({S.is_number(c(v))} AND ({S.number(c(v))} IS NULL OR abs(round({S.number(c(v))}, {sc})) >= {10 ** (p - sc)}))"
        for v, (p, sc) in VITALS.items()
    ]
    bad = " OR ".join([
        f"({c('timestamp')} IS NOT NULL AND {ts} IS NULL)",
        f"({c('date_of_activity')} IS NOT NULL AND {day} IS NULL)",
        *overflow,
        *[f"length({c(t)}) > {n}" for t, n in ACTIVITY_FACT_LIMITS.items()],
    ])
    cells = ", ".join(f"{cell(col)} AS {c(col)}" for col in ACTIVITY_COLUMNS)
    org = f"nullif({S.strip(c('organization_affiliation'))}, '')"
    vitals = ", ".join(
        f"TRY_CAST(round({S.number(c(v))}, {sc}) AS DECIMAL({p},{sc})) AS {v}" for v, (p, sc) in VITALS.items()
    )
    ctes = (
        f"raw AS (SELECT record_no, export_id, {cells} FROM activity_records), "
        f"checked AS (SELECT *, coalesce({bad}, false) AS bad FROM raw), "
        f"accepted AS (SELECT *, {S.person_key(c('e_mail'))} AS k, {org} AS org FROM checked "
        f"WHERE export_id NOT IN (SELECT export_id FROM checked WHERE bad)), "
        f"stored AS (SELECT email AS k, min(profile_id) AS pid FROM prior_profiles GROUP BY email), "
        f"new_people AS (SELECT k, min(record_no) AS first FROM accepted WHERE k IS NOT NULL "
        f"AND k NOT IN (SELECT k FROM stored) GROUP BY k), "
        f"people AS (SELECT k, pid FROM stored UNION ALL SELECT k, (SELECT coalesce(max(profile_id), 0) "
        f"FROM prior_profiles) + row_number() OVER (ORDER BY first) FROM new_people), "
        f"stored_orgs AS (SELECT lower(org_name) AS m, min(org_id) AS oid FROM prior_organizations GROUP BY lower(org_name)), "
        f"new_orgs AS (SELECT lower(org) AS m, min(record_no) AS first FROM accepted WHERE org IS NOT NULL "
        f"AND lower(org) NOT IN (SELECT m FROM stored_orgs) GROUP BY lower(org)), "
        f"orgs AS (SELECT m, oid FROM stored_orgs UNION ALL SELECT m, (SELECT coalesce(max(org_id), 0) "
        f"FROM prior_organizations) + row_number() OVER (ORDER BY first) FROM new_orgs)"
    )
    fact = (
        f"SELECT CAST(row_number() OVER (ORDER BY a.record_no) AS BIGINT) AS activity_id, p.pid AS profile_id, "
        f"o.oid AS organization_id, {ts} AS {c('timestamp')}, CAST({day} AS DATE) AS date_of_activity, {vitals}, "
        f"topics_of_interest, learning_outcome, "
        f"{S.boolean(c('interested_in_continuing'), 'Yes', 'No', case_sensitive=True)} AS interested_in_continuing, "
        f"program_enrollment, TIMESTAMP '{REPORT_LOAD_TIME:%Y-%m-%d %H:%M:%S}' AS created_date "
        f"FROM accepted a LEFT JOIN people p ON a.k = p.k LEFT JOIN orgs o ON lower(a.org) = o.m"
    )
    return ctes, fact


def _enriched_profiles_sql() -> str:
    from carestar.operators.dimensions import PROFILE_ATTRIBUTES

    ctes, _ = _activity_load_sql()
    age = S.truncate_int(S.q("age"))
    value = {a: (age if a == "age" else S.q(a)) for a in PROFILE_ATTRIBUTES}
    newest = ", ".join(
        f"arg_max({value[a]}, record_no) FILTER (WHERE {value[a]} IS NOT NULL) AS new_{a}" for a in PROFILE_ATTRIBUTES
    )
    merged = ", ".join(f"coalesce(n.new_{a}, s.{a}) AS {a}" for a in PROFILE_ATTRIBUTES)
    added = ", ".join(f"n.new_{a}" for a in PROFILE_ATTRIBUTES)
    return (
        f"WITH {ctes}, newest AS (SELECT k, {newest} FROM accepted WHERE k IS NOT NULL GROUP BY k) "
        f"SELECT s.profile_id, s.email, {merged} FROM prior_profiles s "
        f"LEFT JOIN people p ON p.pid = s.profile_id LEFT JOIN newest n ON n.k = p.k "
        f"UNION ALL SELECT p.pid, n.k, {added} FROM newest n JOIN new_people np ON np.k = n.k JOIN people p ON p.k = n.k"
    )


def _timesheet_fact_sql() -> str:
    from carestar.plans.cleaning import TIMESHEET_AMOUNTS
    from carestar.sources.feeds import TIMESHEET_COLUMNS

    c = S.q
    cells = ", ".join(f"{S.null_tokens(c(col))} AS {c(col)}" for col in TIMESHEET_COLUMNS)

    def pair(date: str, time: str) -> str:
        return S.timestamp(f"({c(date)} || ' ' || {c(time)})", *S.MDY_12H)

    bad = " OR ".join([
        f"{pair('start_date', 'start_time')} IS NULL",
        f"{pair('end_date', 'end_time')} IS NULL",
        *[f"({c(a)} IS NOT NULL AND NOT {S.is_number(c(a))})" for a in TIMESHEET_AMOUNTS],
        *[f"({S.is_number(c(a))} AND ({S.number(c(a))} IS NULL OR abs(round({S.number(c(a))}, 2)) >= 100000000))"
          for a in TIMESHEET_AMOUNTS],
    ])
    amounts = ", ".join(f"TRY_CAST(round({S.number(c(a))}, 2) AS DECIMAL(10,2)) AS {a}" for a in TIMESHEET_AMOUNTS)
    ctes = (
        f"raw AS (SELECT record_no, export_id, {cells} FROM timesheet_entries), "
        f"checked AS (SELECT *, coalesce({bad}, false) AS bad FROM raw), "
        f"accepted AS (SELECT * FROM checked WHERE export_id NOT IN (SELECT export_id FROM checked WHERE bad))"
    )
    fact = (
        f"SELECT CAST(row_number() OVER (ORDER BY record_no) AS BIGINT) AS id, project, description, task, {c('group')}, "
        f"{S.boolean(c('billable'), 'yes', 'no')} AS billable, {S.boolean(c('invoiced'), 'yes', 'no')} AS invoiced, "
        f"{amounts}, {S.boolean(c('approval'), 'approved', 'unapproved')} AS approval, "
        f"coalesce(approved_by, 'Unknown') AS approved_by, coalesce(people_engaged, 'Unknown') AS people_engaged, "
        f"{pair('start_date', 'start_time')} AS start_datetime, {pair('end_date', 'end_time')} AS end_datetime "
        f"FROM accepted"
    )
    return ctes, fact


# CTEs naming the accepted rows of each feed's load ("accepted"; survey rows as "keyed").
TIMESHEET_LOAD_CTES, _TIMESHEET_FACT = _timesheet_fact_sql()

# The time-entry fact after loading every timesheet export, each all-or-nothing.
TIMESHEET_FACT_SQL = f"WITH {TIMESHEET_LOAD_CTES} {_TIMESHEET_FACT}"

# The activity fact after loading every activity export, each all-or-nothing.
ACTIVITY_LOAD_CTES, _ACTIVITY_FACT = _activity_load_sql()
ACTIVITY_FACT_SQL = f"WITH {ACTIVITY_LOAD_CTES} {_ACTIVITY_FACT}"
SURVEY_LOAD_CTES = _survey_load_sql()

# The person dimension after the activity load alone: per email and attribute the
# newest non-null value wins; unseen emails become profiles.
ENRICHED_PROFILES_SQL = _enriched_profiles_sql()

def _items_sql(source: str) -> str:
    """(record_no, position, name) per non-empty organization item of ``source`` rows."""
    items = f"list_transform(string_split(collaborated_entity, ','), lambda x: {S.strip('x')})"
    return (
        f"SELECT record_no, position, name FROM (SELECT record_no, "
        f"unnest(generate_series(0, len({items}) - 1)) AS position, unnest({items}) AS name "
        f"FROM {source} WHERE collaborated_entity IS NOT NULL) WHERE name <> ''"
    )


def _new_orgs_sql(items: str, known: str, base: str, org_type: str) -> str:
    """New organizations: per unknown lower-cased name, its first spelling, numbered above ``base``."""
    return (
        f"SELECT {base} + row_number() OVER (ORDER BY record_no, position) AS org_id, name AS org_name, "
        f"{S.lit(org_type)} AS org_type, 'Active' AS org_status FROM (SELECT *, "
        f"row_number() OVER (PARTITION BY lower(name) ORDER BY record_no, position) AS rn FROM ({items}) "
        f"WHERE lower(name) NOT IN (SELECT lower(org_name) FROM {known})) WHERE rn = 1"
    )


def _organizations_sql() -> str:
    partners = _new_orgs_sql(
        _items_sql("accepted"), "prior_organizations", "(SELECT max(org_id) FROM prior_organizations)",
        COMMUNITY_PARTNER,
    )
    churches = _new_orgs_sql(
        "SELECT record_no, 0 AS position, org AS name FROM av WHERE org IS NOT NULL", "after_timesheet",
        "(SELECT max(org_id) FROM after_timesheet)", CHURCH,
    )
    return (
        f"WITH partners AS (WITH {TIMESHEET_LOAD_CTES} {partners}), "
        f"after_timesheet AS (SELECT org_id, org_name, org_type, org_status FROM prior_organizations "
        f"UNION ALL SELECT * FROM partners), "
        f"av AS (WITH {ACTIVITY_LOAD_CTES} SELECT record_no, org FROM accepted) "
        f"SELECT * FROM after_timesheet UNION ALL {churches}"
    )


def _entity_bridge_sql() -> str:
    cells = f"SELECT record_no, {S.null_tokens(S.q('collaborated_entity'))} AS collaborated_entity FROM timesheet_entries"
    partners = _new_orgs_sql("SELECT * FROM items", "prior_organizations",
                             "(SELECT max(org_id) FROM prior_organizations)", COMMUNITY_PARTNER)
    return (
        f"WITH items AS ({_items_sql(f'({cells})')}), partners AS ({partners}), "
        f"orgs AS (SELECT lower(org_name) AS m, min(org_id) AS org_id FROM (SELECT org_id, org_name FROM prior_organizations "
        f"UNION ALL SELECT org_id, org_name FROM partners) GROUP BY lower(org_name)) "
        f"SELECT i.record_no, i.position, o.org_id FROM items i LEFT JOIN orgs o ON lower(i.name) = o.m"
    )


# The organization dimension after the timesheet and activity loads.
ORGANIZATIONS_SQL = _organizations_sql()

# Organization keys of every organization item of every time entry, as one load of all.
ENTITY_BRIDGE_SQL = _entity_bridge_sql()

# Each loaded activity record with its person and organization keys (activity load alone).
ACTIVITY_KEYS_SQL = (
    f"WITH {ACTIVITY_LOAD_CTES} SELECT a.record_no, p.pid AS profile_id, o.oid AS organization_id "
    f"FROM accepted a LEFT JOIN people p ON a.k = p.k LEFT JOIN orgs o ON lower(a.org) = o.m"
)

# Ids the survey load alone gives to emails not stored before.
NEW_SURVEY_KEYS_SQL = f"WITH {SURVEY_LOAD_CTES} SELECT k AS email, CAST(pid AS BIGINT) AS profile_id FROM added"

# Organizations a full load adds, with the defaults a load fills in.
ADDED_ORGANIZATIONS_SQL = (
    f"SELECT org_id, org_status, TIMESTAMP '{REPORT_LOAD_TIME:%Y-%m-%d %H:%M:%S}' AS created_date "
    f"FROM ({ORGANIZATIONS_SQL}) WHERE org_id NOT IN (SELECT org_id FROM prior_organizations)"
)

# The person dimension after the full load: the activity load's profiles, then the
# survey's unseen emails numbered above them.
FULL_LOAD_PROFILES_SQL = (
    f"WITH ep AS ({ENRICHED_PROFILES_SQL}), sv AS (WITH {SURVEY_LOAD_CTES} SELECT k, record_no, fn, ln FROM keyed), "
    f"fresh AS (SELECT k, fn, ln, record_no, row_number() OVER (PARTITION BY k ORDER BY record_no) AS rn "
    f"FROM sv WHERE k IS NOT NULL AND k NOT IN (SELECT email FROM ep)) "
    f"SELECT * FROM ep UNION ALL SELECT (SELECT max(profile_id) FROM ep) + row_number() OVER (ORDER BY record_no), "
    f"k, fn, ln, NULL, NULL, NULL, NULL, NULL FROM fresh WHERE rn = 1"
)


def _pending_outcomes_sql() -> str:
    pending = "SELECT export_id, feed FROM export_log WHERE coalesce(load_status, '') <> 'loaded'"
    per_feed = " UNION ALL ".join(
        f"SELECT export_id, bool_or(bad) AS blocked, count(*) AS records FROM (WITH {ctes} SELECT * FROM checked) "
        f"GROUP BY export_id"
        for ctes in (TIMESHEET_LOAD_CTES, ACTIVITY_LOAD_CTES, SURVEY_LOAD_CTES)
    )
    return (
        f"SELECT p.export_id, p.feed, CASE WHEN v.blocked THEN 'rejected' ELSE 'loaded' END AS status, "
        f"CAST(CASE WHEN v.blocked THEN 0 ELSE coalesce(v.records, 0) END AS BIGINT) AS fact_rows "
        f"FROM ({pending}) p LEFT JOIN ({per_feed}) v ON v.export_id = p.export_id"
    )


# Per export the log does not mark loaded: its outcome when the pending exports load.
PENDING_OUTCOMES_SQL = _pending_outcomes_sql()

# Appending every survey export to a new table and reading it back gives the feed itself.
APPENDED_SURVEYS_SQL = "SELECT * FROM survey_responses"

REFERENCE_SQL = {
    "table_append": APPENDED_SURVEYS_SQL,
    "attach_foreign_key": ACTIVITY_KEYS_SQL,
    "surrogate_keys": NEW_SURVEY_KEYS_SQL,
    "apply_defaults": ADDED_ORGANIZATIONS_SQL,
    "load_all_feeds": FULL_LOAD_PROFILES_SQL,
    "resume_pending_exports": PENDING_OUTCOMES_SQL,
    "resolve_organizations": ORGANIZATIONS_SQL,
    "dimension_bridge": ENTITY_BRIDGE_SQL,
    "load_timesheet_exports": TIMESHEET_FACT_SQL,
    "load_activity_exports": ACTIVITY_FACT_SQL,
    "load_survey_exports": SURVEY_FACT_SQL,
    "resolve_profiles": SURVEY_PROFILES_SQL,
    "enrich_profiles": ENRICHED_PROFILES_SQL,
    "check_unique": REPEATED_KEYS_SQL,
    "value_bridge": TAG_BRIDGE_SQL,
    "distinct_first_seen": FIRST_SEEN_ORGANIZATIONS_SQL,
    "table_lookup": STORED_ORGANIZATION_KEYS_SQL,
}
