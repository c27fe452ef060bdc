"""Jobs over the stored user table: preview, export, provisioning and data
quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import date_problem, parse_instant, whole_years
from tidewater.functions.email import email_domain, email_key, email_problem
from tidewater.operators.profiles import age_band, completeness, dob_after_registered, name_issues, typed_profiles
from tidewater.schemas import TABLE_COLUMNS, TABLE_SCHEMA, VALUE_FIELDS
from tidewater.session import counts_and_total, table_path, work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.user_table import provision_table


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_store")


def readback_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the smallest ids: id, names and email (a top-k, not a sort)."""
    return store(spark, tables_dir).select("id", "first_name", "last_name", "email").orderBy("id").limit(n)


def export_store_partitioned(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the table to a Parquet folder with one subfolder per UTC ingest date,
    replacing earlier output; returns the folder read back."""
    target = target or work_dir(spark, "store_export")
    (
        store(spark, tables_dir)
        .select(*TABLE_COLUMNS, F.to_date("ingested_at").alias("ingest_date"))
        .sortWithinPartitions("ingest_date")
        .write.mode("overwrite")
        .partitionBy("ingest_date")
        .parquet(target)
    )
    schema = T.StructType(TABLE_SCHEMA.fields + [T.StructField("ingest_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(target)


def build_typed_user_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the all-text user table with typed columns for analysts, to a new
    folder unless ``target`` names one; returns it read back."""
    target = target or work_dir(spark, "typed_users")
    typed = typed_profiles(store(spark, tables_dir))
    typed.write.parquet(target)
    return spark.read.schema(typed.schema).parquet(target)


# Catalog names of the keyed user table.
USER_NAMESPACE = "user_streams"
USER_TABLE = "created_users"


def provision_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provision the keyed user table at the stored table's location and
    register it in the catalog (namespace and table only if absent): the data
    exists, so it is left untouched and its rows are returned."""
    return provision_table(spark, table_path(tables_dir, "user_store"), USER_NAMESPACE, USER_TABLE)


def age_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users by whole-year age at registration, in bands."""
    s = store(spark, tables_dir)
    valid = parse_instant(F.col("dob")).isNotNull() & parse_instant(F.col("registered_date")).isNotNull()
    years = F.when(valid, whole_years(F.col("dob"), F.col("registered_date")))
    later = dob_after_registered(F.col("dob"), F.col("registered_date"))
    band = F.when(F.coalesce(later, F.lit(False)), F.lit("unknown")).otherwise(age_band(years))
    return s.select(band.alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("users"))


def registration_cohorts_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored users by registration month (yyyy-MM) and gender as stored."""
    reg = F.col("registered_date")
    month = F.when(parse_instant(reg).isNotNull(), F.substring(reg, 1, 7))
    return (
        store(spark, tables_dir)
        .select(month.alias("month"), "gender")
        .groupBy("month", "gender")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def field_completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored text field: nulls, empties, 'None', padded, filled, distinct."""
    return completeness(store(spark, tables_dir), VALUE_FIELDS)


def email_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose email is NULL, empty or not plain local@domain."""
    s = store(spark, tables_dir).select("id", "email", email_problem(F.col("email")).alias("problem"))
    return s.where(F.col("problem").isNotNull())


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per email domain (case and surrounding space ignored) and their share."""
    domains = store(spark, tables_dir).select(email_domain(F.col("email")).alias("domain")).where(
        F.col("domain").isNotNull()
    )
    counts, total = counts_and_total(domains.groupBy("domain").agg(F.count(F.lit(1)).alias("users")), "users")
    return counts.withColumn("share", F.col("users") / F.lit(total))


def date_text_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, field) pairs whose date text is null, empty, malformed, or a birth
    date after registration."""
    s = store(spark, tables_dir)
    dob_problem = F.coalesce(
        date_problem(F.col("dob")),
        F.when(dob_after_registered(F.col("dob"), F.col("registered_date")), F.lit("after_registered")),
    )
    rows = s.select(
        "id",
        F.array(
            F.struct(F.lit("dob").alias("field"), F.col("dob").alias("value"), dob_problem.alias("problem")),
            F.struct(
                F.lit("registered_date").alias("field"),
                F.col("registered_date").alias("value"),
                date_problem(F.col("registered_date")).alias("problem"),
            ),
        ).alias("checks"),
    ).select("id", F.inline("checks"))
    return rows.where(F.col("problem").isNotNull())


def _shared(keyed: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more ids, with the sorted ids.  Counting first keeps
    the id lists to keys that are really shared."""
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)
    lists = keyed.join(counts.select(key), key, "left_semi").groupBy(key).agg(
        F.array_sort(F.collect_list("id")).alias("id_list")
    )
    return counts.join(lists, key).select(key, "ids", "id_list")


def username_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames (exact text) held by more than one stored id."""
    s = store(spark, tables_dir).select("id", "username").where(
        F.col("username").isNotNull() & (F.col("username") != "")
    )
    return _shared(s, "username")


def shared_email_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails (case and surrounding space ignored) held by more than one stored id."""
    s = store(spark, tables_dir).select("id", email_key(F.col("email")).alias("email_key")).where(
        F.col("email_key").isNotNull()
    )
    return _shared(s, "email_key")


def name_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored names not in NFC or with surrounding white space."""
    return name_issues(store(spark, tables_dir))


# ----------------------------------------------------------------- DuckDB statements
# DuckDB statements over the landed tables that state what the jobs above
# return; the test suite compares the jobs with them.

# White space as Python's str.strip sees it (Unicode White_Space plus \x1c-\x1f).
_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# White space as in the email form check (Unicode White_Space).
_EMAIL_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_VALID_INSTANT = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z') "
    "AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)"
)

SMALLEST_IDS_PREVIEW_SQL = """
SELECT id, first_name, last_name, email FROM user_store ORDER BY id LIMIT 10
"""

FIELD_COMPLETENESS_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS field, {f} AS value FROM user_store" for f in VALUE_FIELDS)
    + """)
SELECT field,
       count(*) AS total,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empties,
       count(*) FILTER (WHERE value = 'None') AS none_text,
       count(*) FILTER (WHERE length(value) > 0 AND regexp_matches(value, '^[ \\t\\r\\n]|[ \\t\\r\\n]$')) AS padded,
       count(*) - count(*) FILTER (WHERE value IS NULL) - count(*) FILTER (WHERE value = '')
                - count(*) FILTER (WHERE value = 'None') AS filled,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY field
"""
)

MALFORMED_EMAILS_SQL = f"""
SELECT id, email,
       CASE WHEN email IS NULL THEN 'null' WHEN email = '' THEN 'empty' ELSE 'malformed' END AS problem
FROM user_store
WHERE email IS NULL OR email = ''
   OR NOT regexp_full_match(email, '[^@{_EMAIL_WS[1:-1]}]+@[^@.{_EMAIL_WS[1:-1]}]+(\\.[^@.{_EMAIL_WS[1:-1]}]+)+')
"""

EMAIL_DOMAIN_SHARES_SQL = f"""
WITH d AS (
  SELECT lower(regexp_replace(regexp_extract(email, '@([^@]*)$', 1), '^{_WS}+|{_WS}+$', '', 'g')) AS domain
  FROM user_store WHERE email LIKE '%@%')
SELECT domain, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM d WHERE domain <> '' GROUP BY domain
"""

USERNAMES_SHARED_SQL = """
SELECT username, count(*) AS ids, list_sort(list(id)) AS id_list
FROM user_store WHERE username IS NOT NULL AND username <> ''
GROUP BY username HAVING count(*) >= 2
"""

EMAIL_KEYS_SHARED_SQL = f"""
WITH k AS (SELECT id, lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')) AS email_key FROM user_store)
SELECT email_key, count(*) AS ids, list_sort(list(id)) AS id_list
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(*) >= 2
"""

DATE_PROBLEMS_SQL = f"""
WITH v AS (
  SELECT id, dob, registered_date,
         {_VALID_INSTANT.format(c="dob")} AS dob_ok,
         {_VALID_INSTANT.format(c="registered_date")} AS reg_ok
  FROM user_store),
p AS (
  SELECT id, 'dob' AS field, dob AS value,
         CASE WHEN dob IS NULL THEN 'null' WHEN dob = '' THEN 'empty' WHEN NOT dob_ok THEN 'malformed'
              WHEN reg_ok AND strptime(dob, '%Y-%m-%dT%H:%M:%S.%gZ') > strptime(registered_date, '%Y-%m-%dT%H:%M:%S.%gZ')
              THEN 'after_registered' END AS problem
  FROM v
  UNION ALL
  SELECT id, 'registered_date', registered_date,
         CASE WHEN registered_date IS NULL THEN 'null' WHEN registered_date = '' THEN 'empty'
              WHEN NOT reg_ok THEN 'malformed' END
  FROM v)
SELECT id, field, value, problem FROM p WHERE problem IS NOT NULL
"""

REGISTRATION_MONTHS_SQL = f"""
SELECT CASE WHEN {_VALID_INSTANT.format(c="registered_date")} THEN substr(registered_date, 1, 7) END AS month,
       gender, count(*) AS users
FROM user_store GROUP BY ALL
"""

AGE_BANDS_SQL = f"""
WITH a AS (
  SELECT CASE WHEN coalesce({_VALID_INSTANT.format(c="dob")}, false)
               AND coalesce({_VALID_INSTANT.format(c="registered_date")}, false)
              THEN CAST(substr(registered_date, 1, 4) AS INT) - CAST(substr(dob, 1, 4) AS INT)
                   - CASE WHEN substr(registered_date, 6, 18) < substr(dob, 6, 18) THEN 1 ELSE 0 END
         END AS years,
         CASE WHEN coalesce({_VALID_INSTANT.format(c="dob")}, false)
               AND coalesce({_VALID_INSTANT.format(c="registered_date")}, false)
              THEN dob > registered_date END AS later
  FROM user_store)
SELECT CASE WHEN later OR years IS NULL OR years < 0 THEN 'unknown'
            WHEN years < 18 THEN 'under_18' WHEN years < 25 THEN '18_24' WHEN years < 35 THEN '25_34'
            WHEN years < 45 THEN '35_44' WHEN years < 55 THEN '45_54' WHEN years < 65 THEN '55_64'
            ELSE '65_plus' END AS band,
       count(*) AS users
FROM a GROUP BY band
"""

NAMES_NOT_CLEAN_SQL = f"""
WITH c AS (
  SELECT id, 'first_name' AS field, first_name AS value FROM user_store WHERE first_name IS NOT NULL
  UNION ALL SELECT id, 'last_name', last_name FROM user_store WHERE last_name IS NOT NULL),
n AS (SELECT *, nfc_normalize(value) AS nfc FROM c),
t AS (SELECT *, regexp_replace(nfc, '^{_WS}+|{_WS}+$', '', 'g') AS clean FROM n)
SELECT id, field, value, clean,
       CASE WHEN nfc <> value AND clean <> nfc THEN 'both' WHEN nfc <> value THEN 'not_nfc' ELSE 'padded' END AS issue
FROM t WHERE clean <> value
"""

TYPED_USERS_SQL = f"""
WITH known AS (
  SELECT id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
         nullif(nullif(gender, ''), 'unknown') AS gender, string_split(nullif(address, ''), ', ') AS parts,
         nullif(nullif(post_code, ''), 'None') AS post_code, nullif(email, '') AS email, nullif(username, '') AS username,
         nullif(dob, '') AS dob, nullif(registered_date, '') AS registered, nullif(phone, '') AS phone,
         nullif(picture, '') AS picture, ingested_at
  FROM user_store
), dated AS (
  SELECT *, CASE WHEN {_VALID_INSTANT.format(c="dob")} THEN try_cast(dob AS TIMESTAMPTZ) END AS born_at,
         CASE WHEN {_VALID_INSTANT.format(c="registered")} THEN try_cast(registered AS TIMESTAMPTZ) END AS registered_at
  FROM known
)
SELECT id, first_name, last_name, gender,
       CASE WHEN len(parts) = 3 AND parts[1] NOT IN ('', 'None') THEN parts[1] END AS street,
       CASE WHEN len(parts) = 3 AND parts[2] NOT IN ('', 'None') THEN parts[2] END AS city,
       CASE WHEN len(parts) = 3 AND parts[3] NOT IN ('', 'None') THEN parts[3] END AS country,
       post_code, email, username, born_at, registered_at, phone, picture, ingested_at,
       list_filter([CASE WHEN len(parts) <> 3 THEN 'address' END, CASE WHEN dob IS NOT NULL AND born_at IS NULL THEN 'dob' END,
                    CASE WHEN registered IS NOT NULL AND registered_at IS NULL THEN 'registered_date' END], lambda x: x IS NOT NULL) AS unconverted
FROM dated
"""
