"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes a value within its format: digits stay digits, separators
stay where they are, a card number keeps a right check digit and a date stays a date. Equal
values get equal pseudonyms in every document, so records stay linked, and two values never
share one. Numbers that fail their format's check are left as they are. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}"
_ISO_DATE = r"(?:19|20)\d\d-\d\d-\d\d"
_DAY_DATE = r"\d\d?([/.])\d\d?\1(?:19|20)\d\d"
# The usual groupings come first, so that a number after the card isn't drawn in.
_CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d(?:[ -]?\d){12,18}"
_SOCIAL = r"\d{3}-\d{2}-\d{4}"
# Ten digits in a row that start with 1 are mostly times in seconds.
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|[02-9]\d{9})"
PERSONAL = rf"(?<![\w.+-])(?:{_EMAIL}|{_IP}|{_ISO_DATE}|{_DAY_DATE}|{_SOCIAL}|{_CARD}|{_PHONE})(?![\w-])"
# Days from 1900 to 2099, as the product of two sides for the network.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)


def _round_value(key: str, round_: Column, side: Column, kind: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, round_, side), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: Column) -> Column:
    """Keyed permutation of pairs (left < sizes[0], right < sizes[1]), as a struct."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        moved = F.when(even, F.pmod(pair["l"] + _round_value(key, i, pair["r"], kind), sizes[0])).otherwise(
            F.pmod(pair["r"] + _round_value(key, i, pair["l"], kind), sizes[1]))
        return F.struct(F.when(even, moved).otherwise(pair["l"]).cast("long").alias("l"),
                        F.when(even, pair["r"]).otherwise(moved).cast("long").alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _once(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), then), 0)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another run of as many digits (2 to 20), one for each run."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest))
    return _once(
        feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key,
                F.concat(F.lit(kind), F.length(digits).cast("string"))),
        lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order; everything else stays."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), i + 1))), F.lit(1))
    ).otherwise(c)), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a run of digits."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, b: a + b)


def _card(text: Column, key: str) -> Column:
    def changed(digits: Column) -> Column:
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _once(body, lambda b: F.concat(b, F.pmod(-_check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))

    # A security code or date may follow the card: without a right check digit, try fewer groups.
    runs = F.array(text, F.regexp_replace(text, r"[ -]\d+$", ""), F.regexp_replace(text, r"[ -]\d+[ -]\d+$", ""))
    valid = F.filter(runs, lambda r: (F.length(_digits(r)) >= 13) & (_check_sum(_digits(r)) % 10 == 0))
    return F.get(F.transform(valid, lambda r: F.concat(
        _once(_once(_digits(r), changed), lambda d: _with_digits(r, d)), F.substring(text, F.length(r) + 1, F.length(text)))), 0)


def _ip(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    sides = [F.get(parts, i) * 256 + F.get(parts, i + 1) for i in (0, 2)]
    pair = feistel(*sides, (F.lit(65536), F.lit(65536)), key, F.lit("ip"))
    return F.when(F.forall(parts, lambda p: p < 256), _once(pair, lambda p: F.concat_ws(
        ".", *[F.floor(p[s] / 256).cast("string") if high else (p[s] % 256).cast("string")
               for s in "lr" for high in (True, False)])))


def _date(text: Column, layout: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(text, F.lit(layout)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
    pair = feistel(F.floor(day / _DAYS[1]), day % _DAYS[1], (F.lit(_DAYS[0]), F.lit(_DAYS[1])), key, F.lit("date"))
    return F.when(day.isNotNull(), _once(pair, lambda p: F.date_format(
        F.date_add(F.lit(_FIRST_DAY).cast("date"), (p["l"] * _DAYS[1] + p["r"]).cast("int")), layout)))


def _last_digits(text: Column, most: int, key: str, kind: str) -> Column:
    """Permute the last digits; a country code before them stays."""
    def changed(digits: Column) -> Column:
        n = F.least(F.length(digits), F.lit(most))
        kept = F.substring(digits, F.lit(1), F.length(digits) - n)
        return F.concat(kept, permuted_digits(F.substring(digits, F.length(digits) - n + 1, n), key, kind))

    return _once(_once(_digits(text), changed), lambda d: _with_digits(text, d))


def _email(text: Column, key: str) -> Column:
    """The mailbox becomes a keyed name; the domain stays."""
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(text)), 256)
    return F.concat(F.lit("u"), F.substring(name, 1, 16), F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL, or the match itself if it isn't valid."""
    whole = lambda pattern: text.rlike(f"^(?:{pattern})$")
    return F.coalesce(
        F.when(F.contains(text, F.lit("@")), _email(text, key))
        .when(whole(_IP), _ip(text, key))
        .when(whole(_ISO_DATE), _date(text, "yyyy-MM-dd", key))
        .when(whole(r"\d\d/\d\d/\d{4}"), F.coalesce(_date(text, "MM/dd/yyyy", key), _date(text, "dd/MM/yyyy", key)))
        .when(whole(r"\d\d\.\d\d\.\d{4}"), _date(text, "dd.MM.yyyy", key))
        .when(whole(r"\d\d?/\d\d?/\d{4}"), F.coalesce(_date(text, "M/d/yyyy", key), _date(text, "d/M/yyyy", key)))
        .when(whole(r"\d\d?\.\d\d?\.\d{4}"), _date(text, "d.M.yyyy", key))
        .when(whole(_SOCIAL), _last_digits(text, 9, key, "social"))
        .when(whole(_CARD), _card(text, key))
        .otherwise(_last_digits(text, 10, key, "phone")),
        text)


def pseudonymise(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, the ``text`` with pseudonyms and ``n_replaced`` of every row.

    ``key`` is secret: whoever has it can turn pseudonyms of numbers and dates back. A
    missing text stays missing, with 0 replaced. Repeated rows get equal results.
    """
    text = F.col(text_column)
    rows = docs.select(F.col(id_column), text.alias("_text"), F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).alias("_found"))
    rows = rows.withColumn("_new", F.transform("_found", lambda m: pseudonym(m, key)))
    joined = F.array_join(F.zip_with(
        F.split("_text", PERSONAL, -1), F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda c: c))
    return rows.select(
        id_column, F.when(F.size("_found") > 0, joined).otherwise(F.col("_text")).alias("text"),
        F.when(F.size("_found") > 0, changed).otherwise(0).cast("long").alias("n_replaced"))
