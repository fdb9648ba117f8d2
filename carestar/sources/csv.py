"""CSV exports: header names, a declared all-text read, and file-order ordinals.

Exports hold free text with commas, doubled quotes and line breaks inside quoted
cells, so files are read with ``multiLine`` (one task per file; the read scales across
files). Only the header record of the first file reaches the driver: it is normalized,
repeated names get '.1', '.2', ... suffixes, a rename map is applied, and the result
becomes a declared all-string schema, so nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.text import dedupe_headers, normalize_header
from carestar.operators.keys import file_ordinals

CSV_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def raw_header(spark: SparkSession, path: str) -> list[str]:
    """The header cells of one CSV file, exactly as written."""
    first = spark.read.options(**{**CSV_OPTIONS, "mode": "PERMISSIVE"}).csv(path).limit(1).collect()
    if not first:
        return []
    return [c if c is not None else "" for c in first[0]]


def header_frame(spark: SparkSession, headers: Sequence[str], table_name: str | None = None) -> DataFrame:
    """(position, raw_header) rows of a header record, ready for column functions."""
    rows = [(i + 1, h) for i, h in enumerate(headers)]
    df = spark.createDataFrame(rows, "position int, raw_header string")
    if table_name is not None:
        df = df.select(F.lit(table_name).alias("table_name"), "*")
    return df


def normalized_headers(spark: SparkSession, headers: Sequence[str], table_name: str | None = None) -> DataFrame:
    """(position, raw_header, name): stripped, lower-cased, spaces to '_', no parentheses."""
    return header_frame(spark, headers, table_name).withColumn("name", normalize_header(F.col("raw_header")))


def column_names(spark: SparkSession, headers: Sequence[str], renames: Mapping[str, str] | None = None) -> list[str]:
    """Final column names: normalized, repeats suffixed left to right, then renamed."""
    norm = [r["name"] for r in normalized_headers(spark, headers).orderBy("position").collect()]
    names = dedupe_headers(norm)
    renames = renames or {}
    return [renames.get(n, n) for n in names]


def read_csv_export(
    spark: SparkSession,
    paths: str | Sequence[str],
    renames: Mapping[str, str] | None = None,
    normalize: bool = True,
    multi_line: bool = True,
    with_ordinal: bool = False,
    stage=None,
) -> DataFrame:
    """Read headered CSV exports (all sharing one header) as all-text columns.

    With ``with_ordinal`` an ``_ord`` column numbers records 1..N by file name and
    position in the file; ``stage`` (DataFrame -> DataFrame, writing and re-reading)
    must then be given, because the numbering reads the scan twice.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    spark_paths = sorted(paths)
    header = raw_header(spark, spark_paths[0])
    names = column_names(spark, header, renames) if normalize else dedupe_headers(header)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    options = {**CSV_OPTIONS, "header": "true", "enforceSchema": "true", "multiLine": str(multi_line).lower()}
    df = spark.read.options(**options).schema(schema).csv(spark_paths)
    if not with_ordinal:
        return df
    if stage is None:
        raise ValueError("with_ordinal needs a stage function to materialize the scan")
    scan = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    return file_ordinals(stage(scan), "_ord")


def read_export_files(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    stage: Callable[[DataFrame], DataFrame],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """All exports of a feed: record_no, export_id and the given text columns.

    Export n has one or more headered files anywhere below ``folder``/export_id=n, whose
    paths sort in record order. Records are numbered by export, file and place. ``renames``
    leads from normalized header names to columns. Fails if the files have different
    headers or lack a column; further columns are ignored.
    """
    cells = spark.read.options(**CSV_OPTIONS).csv(folder)
    scan = stage(cells.select(
        "*",
        F.concat(F.lpad(F.col("export_id").cast("string"), 20, "0"), F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
    ))
    places = [c for c in scan.columns if c.startswith("_c")]
    first = scan.groupBy("_file").agg(F.min("_row_id").alias("_row_id"))
    headers = scan.join(first, ["_file", "_row_id"]).select(
        F.array(*[F.coalesce(c, F.lit("")) for c in places]).alias("header")).distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError(f"the files below {folder} have {'different headers' if headers else 'no header'}")
    names = column_names(spark, headers[0]["header"], renames)
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"the files below {folder} lack the columns {', '.join(missing)}")
    records = scan.join(first, ["_file", "_row_id"], "left_anti").select(
        F.col("export_id").cast("long").alias("export_id"), "_file", "_block", "_row_id",
        *[F.col(places[names.index(c)]).alias(c) for c in columns])
    return file_ordinals(records, "record_no").select("record_no", "export_id", *columns)
