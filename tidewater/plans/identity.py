"""Jobs that find stored users who are likely one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.email import email_key
from tidewater.functions.text import strip_ws
from tidewater.operators.identity import connected_components, minhash_bands, phone_digits, trigram_jaccard
from tidewater.operators.profiles import with_nfc
from tidewater.schemas import VALUE_FIELDS
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

# LSH shape: 43 bands of 7 MinHash rows.  A pair with Jaccard 0.8 becomes a
# candidate with probability 1 - (1 - 0.8**7)**43 > 0.999 (0.7: about 0.97).
# Bands of fewer rows find as many, but also far more pairs that are not alike.
BANDS = 43
ROWS = 7
# Pairs below this similarity are never returned.
MIN_SIMILARITY = 0.7


def person_labels(store: DataFrame) -> DataFrame:
    """Each stored id with its person: the smallest id among those linked,
    directly or through others, by an email key, username or phone."""
    attrs = store.select(
        "id",
        F.explode(
            F.array(
                F.concat(F.lit("e:"), email_key(F.col("email"))),
                F.when(F.col("username") != "", F.concat(F.lit("u:"), F.col("username"))),
                F.concat(F.lit("p:"), phone_digits(F.col("phone"))),
            )
        ).alias("attr"),
    ).where(F.col("attr").isNotNull())
    return connected_components(attrs, store.select("id")).select("id", F.col("label").alias("person_id"))


def person_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored id with its person and the number of ids of that person."""
    labels = person_labels(read_table(spark, tables_dir, "user_store"))
    sizes = labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "person_id").select("id", "person_id", "component_size")


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One record per ``person_id``: each field's newest known value.

    Empty texts, the gender ``unknown`` and the postcode ``None`` stand for
    missing data.  Address and postcode come from the same profile.  All fields
    are found in one aggregation, which combines before the shuffle."""
    filled = lambda f: F.when(F.col(f) != "", F.col(f))
    known = {f: filled(f) for f in VALUE_FIELDS if f != "post_code"}
    known["gender"] = F.when(F.col("gender") != "unknown", filled("gender"))
    postcode = F.when(F.col("post_code") != "None", filled("post_code"))
    # The smallest is the newest; without a time a profile comes last, and ids break ties.
    age = [F.col("ingested_at").isNull(), -F.unix_micros("ingested_at"), F.col("id")]
    first = lambda value, *more: F.min(F.when(value.isNotNull(), F.struct(*age, value.alias("value"), *more)))
    merged = profiles.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        *[first(v, *([postcode.alias("post_code")] if f == "address" else [])).alias(f) for f, v in known.items()],
        F.max("ingested_at").alias("ingested_at"),
    )
    value = lambda f: F.col("address.post_code") if f == "post_code" else F.col(f"{f}.value")
    return merged.select("person_id", "profiles", *[value(f).alias(f) for f in VALUE_FIELDS], "ingested_at")


def golden_person_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the stored profiles of each person; writes the merged records and,
    beside them, which stored id went into which person."""
    out = target or work_dir(spark, "persons")
    store = read_table(spark, tables_dir, "user_store")
    labels = person_labels(store)
    labels.write.mode("overwrite").parquet(f"{out}/members")
    records = merged_profiles(store.join(labels, "id"))
    records.write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.schema(records.schema).parquet(f"{out}/records")


def near_duplicate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored users whose name-and-birth-date signatures have a
    character 3-gram Jaccard index of at least 0.7, with the exact value."""
    s = read_table(spark, tables_dir, "user_store")
    raw_sig = F.lower(
        strip_ws(
            F.concat(
                F.coalesce("first_name", F.lit("")),
                F.lit(" "),
                F.coalesce("last_name", F.lit("")),
                F.lit("|"),
                F.coalesce("dob", F.lit("")),
            )
        )
    )
    # Signatures and band keys feed several branches; checkpointing them (to
    # spark.checkpoint.dir) runs each Python helper once per row.
    sigs = with_nfc(s.select("id", raw_sig.alias("_raw")), "_raw", "sig").select("id", "sig").checkpoint()
    # One row per distinct signature; ids with equal signatures pair up at the end.
    distinct = sigs.select("sig", F.xxhash64("sig").alias("code")).distinct().where(F.length("sig") >= 3)
    # A fixed number of partitions, as signatures are small and their MinHashes are not.
    spread = distinct.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "code")
    banded = spread.select("code", F.explode(minhash_bands(F.col("sig"), BANDS, ROWS)).alias("band")).checkpoint()
    # Only codes go through the band join; the texts join the distinct pairs it leaves.
    sides = [banded.select("band", F.col("code").alias(f"code_{s}")) for s in "ab"]
    paired = sides[0].join(sides[1], "band").where("code_a < code_b").select("code_a", "code_b").distinct()
    for s in "ab":
        paired = paired.join(distinct.select(F.col("code").alias(f"code_{s}"), F.col("sig").alias(f"sig_{s}")), f"code_{s}")
    similarity = trigram_jaccard("sig_a", "sig_b")
    candidates = paired.select("sig_a", "sig_b", similarity.alias("similarity")).where(F.col("similarity") >= MIN_SIMILARITY)
    same = distinct.select(F.col("sig").alias("sig_a"), F.col("sig").alias("sig_b"), F.lit(1.0).alias("similarity"))
    sig_pairs = candidates.unionByName(same)
    ids_a = sigs.select(F.col("id").alias("id_x"), F.col("sig").alias("sig_a"))
    ids_b = sigs.select(F.col("id").alias("id_y"), F.col("sig").alias("sig_b"))
    pairs = sig_pairs.join(ids_a, "sig_a").join(ids_b, "sig_b").where(F.col("id_x") != F.col("id_y"))
    return pairs.select(
        F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b"), "similarity"
    ).dropDuplicates(["id_a", "id_b"])
