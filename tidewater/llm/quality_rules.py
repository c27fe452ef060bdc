"""Rule-based text quality with line frequencies across documents.

Counts within a text catch short and repetitive documents.  Across documents,
normalised lines are hashed and counted per host: a line that many different
documents of one host carry is its boilerplate.  Such lines are taken away, and
a document that loses most of its words with them is rejected.  Everything is
column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import table_path

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30
# A line in more different documents of one host than this is boilerplate.
MOST_DOCUMENTS_PER_LINE = 50
# A document keeps at least this share of its words outside boilerplate, or is rejected.
LEAST_KEPT_PERCENT = 30


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda word: word != "")


def has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(SPACES)) != ""


def lines_of(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), has_word)


def with_repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Adds how many of ``words`` lie in a window of WINDOW_WORDS words that
    occurs more than once in the same text.

    Windows are hashed and sorted with their places; equal neighbours repeat.
    Each repeated window then adds the words beyond the previous one's end."""
    last = F.size("_hashes") - WINDOW_WORDS
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("_hashes", i + 1, WINDOW_WORDS)))
    found = docs.withColumn("_hashes", F.transform(words, lambda word: F.xxhash64(word)))
    found = found.withColumn("_windows", F.when(last > 0, hashes))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda e, i: F.coalesce(F.get("_placed", i)["h"] == e["h"], F.lit(False))
    repeated = F.filter("_placed", lambda e, i: same(e, i - 1) | same(e, i + 1))
    starts = F.array_sort(F.transform(repeated, lambda e: e["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(
        starts,
        start,
        lambda a, i: F.struct(
            (i + WINDOW_WORDS).alias("end"), (a["n"] + F.least(F.lit(WINDOW_WORDS), i + WINDOW_WORDS - a["end"])).alias("n")
        ),
        lambda a: a["n"],
    )
    return found.withColumn(name, F.coalesce(covered, F.lit(0))).drop("_hashes", "_windows", "_placed")


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: columns ``keep``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(*keep, lines_of(text).alias("_lines"), *([] if "text" in keep else ["text"]))
    counted = lines.select(
        *keep,
        words_of(text).alias("_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
    )
    counted = with_repeated_words(counted, "_words", "n_repeat_words").withColumn("n_words", F.size("_words"))
    counted = counted.withColumn("word_chars", F.length(F.array_join("_words", "")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counted.select(*keep, *(F.col(n).cast("bigint").alias(n) for n in names))


def line_key(line: Column) -> Column:
    """Equal for lines that differ in case, digits and spacing only."""
    return F.xxhash64(F.lower(F.regexp_replace(line, r"[ \t\x0B\f\r0-9]+", " ")))


def boilerplate_lines(rows: DataFrame, most: int = MOST_DOCUMENTS_PER_LINE) -> DataFrame:
    """Per _host and _row of ``rows`` with boilerplate: _boilerplate, the keys of those lines.

    Whole copies of one text count as one document, so that copying alone makes
    no line boilerplate."""
    own = F.array_distinct(F.transform(lines_of(F.col("text")), line_key))
    lines = rows.select("_host", "_row", F.xxhash64("text").alias("copy"), F.explode(own).alias("line"))
    carried = lines.select("_host", "line", "copy").distinct().groupBy("_host", "line").count().where(F.col("count") > most)
    found = lines.join(carried, ["_host", "line"], "left_semi")
    return found.groupBy("_host", "_row").agg(F.collect_set("line").alias("_boilerplate"))


def without_lines(text: Column, keys: Column) -> Column:
    """``text`` without the lines whose key is in ``keys``; lines without a word stay."""
    stays = lambda line: ~has_word(line) | ~F.array_contains(keys, line_key(line))
    return F.when(keys.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row of ``docs``: its counts, base_failed, boilerplate_percent, kept and clean_text.

    ``clean_text`` is the text without the host's boilerplate lines, and
    ``boilerplate_percent`` the share of words that it lacks.  ``base_failed``:
    under LEAST_WORDS words, or more than MOST_REPEATED_PERCENT of them in
    repeated windows.  ``kept``: neither that, nor depleted by taking away the
    boilerplate.  Null and empty texts have no words and fail.  Rows without a
    host share one; ids may repeat or be missing; other columns are not read."""
    rows = docs.select("doc_id", "text", F.coalesce(F.col(host), F.lit("")).alias("_host"))
    # Rows of one host that share this hash may share their boilerplate: it is the host's in any case.
    rows = rows.withColumn("_row", F.xxhash64("doc_id", "text"))
    counts = text_counts(rows, ("doc_id", "text", "_host", "_row"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).join(boilerplate_lines(rows), ["_host", "_row"], "left")
    judged = judged.withColumn("clean_text", without_lines(F.col("text"), F.col("_boilerplate")))
    lost = 100 * (F.col("n_words") - F.size(words_of(F.col("clean_text")))) / F.col("n_words")
    judged = judged.withColumn("boilerplate_percent", F.when(F.col("_boilerplate").isNotNull(), lost).otherwise(0.0))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("boilerplate_percent") <= 100 - LEAST_KEPT_PERCENT))
    counted = [c for c in counts.columns if c not in ("text", "_host", "_row")]
    return judged.select(*counted, "base_failed", "boilerplate_percent", "kept", "clean_text")


def document_quality_rules(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(spark.read.parquet(table_path(tables_dir, "documents"))).drop("clean_text")
