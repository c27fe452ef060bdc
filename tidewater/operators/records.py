"""API pages and records: parse landed bodies, explode results, validate and
flatten each record into the 12-field flat user.

Bodies are parsed once into Variant, which keeps the difference between an
absent key (path lookup gives SQL NULL) and a JSON null (a Variant null) that
the defaults depend on.  Duplicate keys keep their last value
(``spark.sql.variant.allowDuplicateKeys``, set by ``tidewater.session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ids import stable_uuid
from tidewater.functions.payload import parse_whole_json

# Page reject reasons: not JSON, JSON but not an object, results null or not an array.
PAGE_REASONS = ["not_json", "not_object", "bad_results"]

# Record checks in the order they run; the first failure is the reason.
RECORD_CHECKS = [
    "record",
    "location",
    "name.first",
    "name.last",
    "street",
    "login.username",
    "dob.date",
    "registered.date",
    "picture.medium",
]


def _node(v: Column, path: str) -> Column:
    """The Variant at ``path``; SQL NULL when the key or a parent is absent or
    a parent is not an object."""
    return F.try_variant_get(v, path, "variant")


def _text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, numbers in decimal,
    objects and arrays as JSON text; NULL for JSON null or absent."""
    return F.try_variant_get(v, path, "string")


def _is_object(node: Column) -> Column:
    return F.try_variant_get(node, "$", "map<string,variant>").isNotNull()


def _is_json_null(node: Column) -> Column:
    return F.coalesce(F.is_variant_null(node), F.lit(False))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``results`` (the results array) and
    ``page_reason`` (NULL for a usable page).

    The parse and the array cast sit behind one-element ``explode`` barriers,
    so a later filter on the verdict is not pushed below them and each body is
    parsed once."""
    staged = pages.withColumn("doc", F.explode(F.array(parse_whole_json(F.col("body")))))
    staged = staged.withColumn(
        "_results", F.explode(F.array(F.try_variant_get(F.col("doc"), "$.results", "array<variant>")))
    )
    is_object = F.col("body").rlike(r"^[ \t\r\n]*\{")
    reason = (
        F.when(F.col("doc").isNull(), F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(F.col("_results").isNotNull(), F.lit(None).cast("string"))
        .when(_node(F.col("doc"), "$.results").isNotNull(), F.lit("bad_results"))
    )
    return (
        staged.withColumn("page_reason", reason)
        .withColumn("results", F.when(F.col("page_reason").isNull(), F.col("_results")))
        .drop("_results")
    )


def explode_records(parsed_pages: DataFrame, *keep: str) -> DataFrame:
    """One row per element of a usable page's results: the kept page columns,
    ``position`` (0-based) and ``element`` (a Variant)."""
    return parsed_pages.where(F.col("page_reason").isNull()).select(
        *keep, F.posexplode(F.col("results")).alias("position", "element")
    )


def record_reason(e: Column) -> Column:
    """The first failing check of a record, or NULL when it is accepted."""
    loc = _node(e, "$.location")
    street = _node(e, "$.location.street")

    def bad_container(node: Column) -> Column:
        return node.isNotNull() & (_is_json_null(node) | ~_is_object(node))

    def missing(path: str) -> Column:
        return _node(e, path).isNull()

    return (
        F.when(e.isNull() | ~_is_object(e), F.lit("record"))
        .when(bad_container(loc), F.lit("location"))
        .when(missing("$.name.first"), F.lit("name.first"))
        .when(missing("$.name.last"), F.lit("name.last"))
        .when(bad_container(street), F.lit("street"))
        .when(missing("$.login.username"), F.lit("login.username"))
        .when(missing("$.dob.date"), F.lit("dob.date"))
        .when(missing("$.registered.date"), F.lit("registered.date"))
        .when(missing("$.picture.medium"), F.lit("picture.medium"))
    )


def _with_default(e: Column, path: str, absent: str, null_text: str | None) -> Column:
    """Value at ``path``; ``absent`` when the key is missing and ``null_text``
    (NULL when None) when it is a JSON null."""
    node = _node(e, path)
    null_value = F.lit(null_text) if null_text is not None else F.lit(None).cast("string")
    return (
        F.when(node.isNull(), F.lit(absent))
        .when(_is_json_null(node), null_value)
        .otherwise(_text(e, path))
    )


def format_address(number: Column, street: Column, city: Column, country: Column) -> Column:
    """'<number> <street>, <city>, <country>' with commas and spaces trimmed
    from both ends only; inner separators stay."""
    joined = F.concat(number, F.lit(" "), street, F.lit(", "), city, F.lit(", "), country)
    return F.btrim(joined, F.lit(", "))


def flat_fields(e: Column, null_text: str = "None") -> list[Column]:
    """The 11 value fields of an accepted record, with the producer's defaults:
    absent gender is 'unknown'; absent email, phone, postcode or address part
    is ''; a JSON null address part or postcode is ``null_text``."""
    def part(path: str) -> Column:
        return _with_default(e, path, "", null_text)

    return [
        _text(e, "$.name.first").alias("first_name"),
        _text(e, "$.name.last").alias("last_name"),
        _with_default(e, "$.gender", "unknown", None).alias("gender"),
        format_address(
            part("$.location.street.number"),
            part("$.location.street.name"),
            part("$.location.city"),
            part("$.location.country"),
        ).alias("address"),
        part("$.location.postcode").alias("post_code"),
        _with_default(e, "$.email", "", None).alias("email"),
        _text(e, "$.login.username").alias("username"),
        _text(e, "$.dob.date").alias("dob"),
        _text(e, "$.registered.date").alias("registered_date"),
        _with_default(e, "$.phone", "", None).alias("phone"),
        _text(e, "$.picture.medium").alias("picture"),
    ]


def record_id(page_id: Column, position: Column) -> Column:
    """Stable id of the record at ``position`` of page ``page_id``."""
    return stable_uuid(page_id, position, namespace="record")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted)."""
    return records.withColumn("reason", record_reason(F.col("element")))


def flatten_records(
    classified: DataFrame, *keep: str, null_text: str = "None", random_ids: bool = False
) -> DataFrame:
    """Accepted records as flat users: kept columns, page_id, position, id and the 11 fields.

    Ids are stable by default (the same record position always gets the same
    id, so a replay stores nothing twice); ``random_ids`` gives each record a
    fresh random UUID instead, which is not replay-safe."""
    e = F.col("element")
    rid = F.expr("uuid()") if random_ids else record_id(F.col("page_id"), F.col("position"))
    return classified.where(F.col("reason").isNull()).select(
        *keep,
        "page_id",
        "position",
        rid.alias("id"),
        *flat_fields(e, null_text),
    )


def country_text(e: Column) -> Column:
    """location.country as given: NULL when absent or JSON null."""
    return _text(e, "$.location.country")


def postcode_kind(e: Column) -> Column:
    """How location.postcode arrives: number, zero_text, text, null or absent."""
    node = _node(e, "$.location.postcode")
    kind = F.schema_of_variant(node)
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    text = _text(e, "$.location.postcode")
    return (
        F.when(node.isNull(), F.lit("absent"))
        .when(_is_json_null(node), F.lit("null"))
        .when(is_number, F.lit("number"))
        .when(kind == "STRING", F.when(text.startswith("0"), F.lit("zero_text")).otherwise(F.lit("text")))
        .otherwise(F.lit("other"))
    )
