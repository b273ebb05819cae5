"""Manifest operators: validate year fields and expand rows into partition requests.

The manifest is small (one row per request line), so these frames are the
natural broadcast side of every join against the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.functions.text import partition_prefix

# A year field: an optional sign and ASCII digits, with any Unicode white space around.
YEAR_TEXT = r"(?U)\A[\s\x{1c}-\x{1f}]*([+-]?[0-9]+)[\s\x{1c}-\x{1f}]*\z"


def parse_year(field: F.Column) -> F.Column:
    """The year as an int, or null unless the text is a signed ASCII integer within 32 bits."""
    digits = F.regexp_extract(F.coalesce(field, F.lit("")), YEAR_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """One row per manifest row: row_no, location_id, the parsed years, valid, reason.

    location_id is kept verbatim, null becoming ''. A reversed range is valid;
    country is never checked.
    """
    lo = parse_year(F.col("start_year"))
    hi = parse_year(F.col("end_year"))
    checked = manifest.select(
        "row_no",
        F.coalesce(F.col("location_id"), F.lit("")).alias("location_id"),
        lo.alias("_lo"),
        hi.alias("_hi"),
    )
    valid = F.col("_lo").isNotNull() & F.col("_hi").isNotNull()
    return checked.select(
        "row_no",
        "location_id",
        F.when(valid, F.col("_lo")).alias("start_year_int"),
        F.when(valid, F.col("_hi")).alias("end_year_int"),
        valid.alias("valid"),
        F.when(valid, F.lit(None).cast("string"))
        .when(F.col("_lo").isNull() & F.col("_hi").isNull(), F.lit("both"))
        .when(F.col("_lo").isNull(), F.lit("start_year"))
        .otherwise(F.lit("end_year"))
        .alias("reason"),
    )


def requested_years(validated: DataFrame) -> DataFrame:
    """(row_no, location_id, year) for every year each valid row asks for; a reversed range asks none."""
    rows = validated.where(F.col("valid") & (F.col("start_year_int") <= F.col("end_year_int")))
    return rows.select(
        "row_no",
        "location_id",
        F.explode(F.sequence("start_year_int", "end_year_int")).alias("year"),
    )


def partition_requests(validated: DataFrame) -> DataFrame:
    """One request per distinct (location_id, year): the highest asking row_no and the prefix."""
    return (
        requested_years(validated)
        .groupBy("location_id", "year")
        .agg(F.max("row_no").alias("row_no"))
        .select("location_id", "year", "row_no",
                partition_prefix(F.col("location_id"), F.col("year")).alias("prefix"))
    )


def request_overlaps(validated: DataFrame) -> DataFrame:
    """Partitions asked for by two or more valid rows, with the asking row numbers."""
    return (
        requested_years(validated)
        .groupBy("location_id", "year")
        .agg(F.count("*").alias("n_rows"), F.sort_array(F.collect_list("row_no")).alias("row_nos"))
        .where(F.col("n_rows") >= 2)
    )
