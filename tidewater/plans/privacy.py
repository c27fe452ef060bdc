"""Jobs that erase users on request and export users without direct identifiers."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import parse_instant
from tidewater.functions.email import email_domain, email_key
from tidewater.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, POSITION, TABLE_COLUMNS
from tidewater.session import materialize, work_dir
from tidewater.sources.tables import distinct_positions, read_table

# A UUID with all or none of its hyphens that is not part of a longer run of hexadecimal digits.
ID_IN_TEXT = (
    r"(?<![0-9a-fA-F])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
    r"(?![0-9a-fA-F])"
)


def bare_id(user_id: Column) -> Column:
    """An id without hyphens and case, as mentions are compared."""
    return F.lower(F.replace(user_id, F.lit("-"), F.lit("")))


def mentioned_ids(*contents: Column) -> Column:
    """Every id that byte contents mention, whether or not they can be parsed.
    One byte is read as one character, so no content is unreadable."""
    text = F.concat_ws("\n", *[F.decode(c, "ISO-8859-1") for c in contents])
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(ID_IN_TEXT), F.lit(0)), bare_id))


def erase_users(spark: SparkSession, ids: DataFrame, store: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Erase the users in ``ids`` (column ``id``, UUIDs) from the user table and from every message that mentions them.

    Ids are pulled out of keys and values and joined with the requests, so the
    cost does not grow with the number of requests times messages.  Writes under
    ``target``: ``user_store`` and ``topic_messages`` without them, and
    ``erased`` with the number of messages per requested id.  Returns the
    message log that is left, each position once."""
    requests = materialize(ids.select("id", bare_id(F.col("id")).alias("bare")).distinct())
    store.select(*TABLE_COLUMNS).join(requests.select("id"), "id", "left_anti").write.mode("overwrite").parquet(f"{target}/user_store")
    found = messages.select(*POSITION, F.explode(mentioned_ids(F.col("key"), F.col("value"))).alias("bare"))
    # Copies of a message are one message.
    erased = materialize(found.join(requests, "bare").select(*POSITION, "id").distinct())
    counts = erased.groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    (
        requests.select("id").join(counts, "id", "left")
        .select("id", F.coalesce("messages", F.lit(0)).alias("messages"))
        .write.mode("overwrite").parquet(f"{target}/erased")
    )
    left = messages.select(*MESSAGE_COLUMNS).join(erased.select(*POSITION), POSITION, "left_anti")
    distinct_positions(left).select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(f"{target}/topic_messages")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{target}/topic_messages")


def token_of(secret: str, kind: str):
    """A function of a text column that gives keyed tokens (HMAC-SHA256).  The
    secret travels inside the function, so it stands in no plan and no log."""
    key = secret.encode()

    @F.pandas_udf(T.StringType())
    def token(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else hmac.digest(key, f"{kind}:{t}".encode(), "sha256").hex())

    return token


def pseudonymised_users(store: DataFrame, secret: str) -> DataFrame:
    """Stored users without direct identifiers.  Equal ids and equal emails
    (case and surrounding space ignored) have equal tokens under one secret."""
    valid = lambda date: parse_instant(F.col(date)).isNotNull()
    return store.select(
        token_of(secret, "id")(F.col("id")).alias("user_token"),
        token_of(secret, "email")(email_key(F.col("email"))).alias("email_token"),
        "gender",
        email_domain(F.col("email")).alias("email_domain"),
        F.when(valid("dob"), F.substring("dob", 1, 4).cast("int")).alias("birth_year"),
        F.when(valid("registered_date"), F.substring("registered_date", 1, 7)).alias("registered_month"),
    )


def pseudonymised_user_export(
    spark: SparkSession, tables_dir: str, secret: str | None = None, target: str | None = None
) -> DataFrame:
    """Export the user table for analysts.  With the same ``secret`` tokens are
    the same in every export; without one they cannot be linked to any other."""
    out = target or work_dir(spark, "pseudonymised_users")
    users = pseudonymised_users(read_table(spark, tables_dir, "user_store"), secret or secrets.token_hex(32))
    users.write.mode("overwrite").parquet(out)
    return spark.read.schema(users.schema).parquet(out)
