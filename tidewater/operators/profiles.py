"""Profiles of stored user rows: field completeness, names, emails, dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_instant
from tidewater.functions.text import nfc, strip_ws


def unpivot_fields(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, field, value) rows, one per input row and field."""
    return df.unpivot([key], fields, "field", "value")


def with_nfc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = NFC of ``value``.  Pure-ASCII text is already NFC, so only
    rows with other characters go through the Python normaliser."""
    ascii_only = F.coalesce(~F.col(value).rlike(r"[^\x00-\x7F]"), F.lit(True))
    plain = df.where(ascii_only).withColumn(out, F.col(value))
    other = df.where(~ascii_only).withColumn(out, nfc(F.col(value)))
    return plain.unionByName(other)


def name_issues(store: DataFrame, fields=("first_name", "last_name")) -> DataFrame:
    """(id, field) pairs whose name differs from its clean form (NFC, trimmed)."""
    cells = unpivot_fields(store.select("id", *fields), "id", list(fields)).where(F.col("value").isNotNull())
    normed = with_nfc(cells, "value", "_nfc").withColumn("clean", strip_ws(F.col("_nfc")))
    not_nfc = F.col("_nfc") != F.col("value")
    padded = F.col("clean") != F.col("_nfc")
    issue = (
        F.when(not_nfc & padded, F.lit("both"))
        .when(not_nfc, F.lit("not_nfc"))
        .when(padded, F.lit("padded"))
    )
    return normed.where(F.col("clean") != F.col("value")).select(
        "id", "field", "value", "clean", issue.alias("issue")
    )


def completeness(store: DataFrame, fields: list[str]) -> DataFrame:
    """Per field: total, nulls, empties, the text 'None', padded, filled, distinct."""
    cells = unpivot_fields(store.select("id", *fields), "id", fields)
    v = F.col("value")
    padded = (F.length(v) > 0) & v.rlike(r"^[ \t\r\n]|[ \t\r\n]\z")
    out = cells.groupBy("field").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("empties"),
        F.count_if(v == "None").alias("none_text"),
        F.count_if(padded).alias("padded"),
        F.count_distinct(v).alias("distinct_values"),
    )
    filled = F.col("total") - F.col("nulls") - F.col("empties") - F.col("none_text")
    return out.select(
        "field", "total", "nulls", "empties", "none_text", "padded", filled.alias("filled"), "distinct_values"
    )


def known_value(field: str) -> Column:
    """The stored text, or NULL where it stands for missing data: empty text, the
    gender ``unknown`` and the postcode ``None``."""
    missing = ["", *{"gender": ["unknown"], "post_code": ["None"]}.get(field, [])]
    return F.when(~F.col(field).isin(missing), F.col(field))


def typed_profiles(users: DataFrame) -> DataFrame:
    """Stored all-text users with typed columns; no user is lost.

    Missing data is NULL.  An address of exactly three parts becomes street, city
    and country, well-formed date texts become instants, and ``unconverted`` names
    the fields that are filled but did not convert."""
    address, dob, registered = (known_value(f) for f in ("address", "dob", "registered_date"))
    parts = F.split(address, ", ", -1)
    part = lambda i: F.when((F.size(parts) == 3) & ~parts[i].isin("", "None"), parts[i])
    failed = {
        "address": F.size(parts) != 3,
        "dob": parse_instant(dob).isNull(),
        "registered_date": parse_instant(registered).isNull(),
    }
    names = F.array(*[F.when(known_value(f).isNotNull() & bad, F.lit(f)) for f, bad in failed.items()])
    return users.select(
        "id",
        *[known_value(f).alias(f) for f in ("first_name", "last_name", "gender")],
        *[part(i).alias(name) for i, name in enumerate(("street", "city", "country"))],
        *[known_value(f).alias(f) for f in ("post_code", "email", "username")],
        parse_instant(dob).alias("born_at"),
        parse_instant(registered).alias("registered_at"),
        *[known_value(f).alias(f) for f in ("phone", "picture")],
        "ingested_at",
        F.array_compact(names).alias("unconverted"),
    )


def age_band(years: Column) -> Column:
    """Band of a whole-year age; 'unknown' when the age is NULL or negative."""
    return (
        F.when(years.isNull() | (years < 0), F.lit("unknown"))
        .when(years < 18, F.lit("under_18"))
        .when(years < 25, F.lit("18_24"))
        .when(years < 35, F.lit("25_34"))
        .when(years < 45, F.lit("35_44"))
        .when(years < 55, F.lit("45_54"))
        .when(years < 65, F.lit("55_64"))
        .otherwise(F.lit("65_plus"))
    )


def dob_after_registered(dob: Column, registered: Column) -> Column:
    return parse_instant(dob) > parse_instant(registered)
