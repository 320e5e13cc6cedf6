"""File sources and sinks: CSV, literal rows, catalog tables and layouts.

These cover loading and saving frames the way a data team does it on Spark:
declared schemas instead of inference where possible, atomic directory
writes, and file layouts (partitioning, sorting) that let later filters skip
data instead of secondary indexes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headered CSV read with a declared schema (no inference pass)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, parse_dates: Sequence[str] = ()
) -> DataFrame:
    """Headered CSV with inferred types; ``parse_dates`` columns become timestamps.

    Inference costs an extra pass over the files; prefer ``read_csv_typed``
    for large inputs.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    for name in parse_dates:
        df = df.withColumn(name, F.try_to_timestamp(F.col(name).cast("string")))
    return df


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV with every listed column declared as text, for raw landing."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return read_csv_typed(spark, path, schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV, one file per partition, no index column.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by
    default), so raw text survives a round trip.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def encode_text(c: Column) -> Column:
    r"""Text without line breaks, from which ``decode_text`` restores every value.

    A line feed becomes ``\n``, a carriage return ``\r``, a backslash two of them and null ``\N``.
    """
    single = F.replace(F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.coalesce(single, F.lit("\\N"))


def decode_text(c: Column) -> Column:
    """The value that ``encode_text`` wrote; a missing one was empty text."""
    # What two backslashes stand for is set aside first, so that the others only start line breaks.
    parts = F.transform(F.split(c, r"\\\\"), lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(c.isNull(), "").when(c != "\\N", F.array_join(parts, "\\"))


#: Quotes inside a value are doubled, and times keep their microseconds.
EXACT_CSV = {"header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Headered CSV that loses nothing, one record per line, so that large files can be read in parts."""
    texts = {name: encode_text(F.col(f"`{name}`")) for name, kind in df.dtypes if kind == "string"}
    df.withColumns(texts).write.options(**EXACT_CSV).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``write_exact_csv`` wrote, with its declared types."""
    read = spark.read.schema(schema).options(**EXACT_CSV).csv(path)
    return read.withColumns({name: decode_text(F.col(f"`{name}`")) for name, kind in read.dtypes if kind == "string"})



def save_table(df: DataFrame, name: str, mode: str = "errorifexists", location: str | None = None) -> DataFrame:
    """Save as a catalog table ``database.table`` (creating the database, optionally at
    ``location``) and scan it back by name."""
    spark = df.sparkSession
    if "." in name:
        database = name.split(".", 1)[0]
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    df.write.mode(mode).format("parquet").saveAsTable(name)
    return spark.table(name)


def append_rows(
    target_path: str, rows: DataFrame, defaults: dict[str, Column] | None = None
) -> None:
    """``INSERT ... SELECT`` into a Parquet folder; omitted columns take their defaults."""
    if defaults:
        rows = rows.withColumns({k: v for k, v in defaults.items() if k not in rows.columns})
    rows.write.mode("append").parquet(target_path)



def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Freeze an intermediate result.

    With a path the frame is written there and read back (a materialized
    intermediate that survives executor loss and can be inspected); without
    one it is checkpointed into the session's checkpoint folder.
    """
    if path is None:
        return df.checkpoint(eager=True)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL (chained CTEs allowed) over frames registered as temporary views."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str = "errorifexists",
) -> None:
    """Write so that filters on ``partition_by`` prune folders and filters on
    ``sort_by`` skip row groups by their min/max statistics.

    Rows are dealt out by ranges of all these columns, so each task writes few
    files and a large folder gets several, each with its own range of ``sort_by``.
    """
    (
        df.repartitionByRange(*partition_by, *sort_by)
        .sortWithinPartitions(*partition_by, *sort_by)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_subset(df: DataFrame, predicate: Column, path: str, mode: str = "errorifexists") -> None:
    """Persist only the rows matching ``predicate`` (the frequently read subset)."""
    df.filter(predicate).write.mode(mode).parquet(path)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).count()


def generate_orders(
    spark: SparkSession,
    n: int,
    end: str,
    seed: int = 42,
    weights: Sequence[tuple[str, float]] = (
        ("pending", 0.10),
        ("paid", 0.30),
        ("shipped", 0.30),
        ("delivered", 0.20),
        ("cancelled", 0.10),
    ),
    days: int = 365,
) -> DataFrame:
    """``n`` synthetic orders over the ``days`` before ``end``.

    One uniform draw per row, hashed from the id and ``seed`` so reruns and
    recomputed partitions agree, picks the status by cumulative weight.
    """
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    status = None
    upper = 0.0
    for name, weight in weights:
        upper += weight
        status = (
            F.when(draw < upper, F.lit(name))
            if status is None
            else status.when(draw < upper, F.lit(name))
        )
    status = status.otherwise(F.lit(weights[-1][0]))
    offset = F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(days * 86400)).cast("long")
    placed = F.timestamp_seconds(F.unix_timestamp(F.lit(end).cast("timestamp")) - offset)
    return spark.range(1, n + 1).select(
        F.col("id"), placed.alias("placed_at"), status.alias("status")
    )
