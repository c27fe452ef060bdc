"""Allow and block verdicts for page addresses.

Rules name a host and a path; the longest that fits decides.  Addresses without
a rule are judged by a logistic regression on hashed character n-grams of host
and path, trained from a small labelled table.  Everything is column
expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import table_path

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 15

# (verdict, host and path).
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

# Made-up addresses of sites that training data should not hold: betting,
# advertising, adult content, spam and fake shops.
BLOCKED_EXAMPLES = """
www.casino-royal.example.org/en/slots  m.online-casino.example.com/de/12  best-casino-win.example.net/en/7  blog.casino.example.org/fr/3
free-bets.example.com/en/45  www.sports-bets.example.net/en/live  m.bet-now.example.org/es/8  betting-tips.example.com/en/9
poker-tables.example.net/en/1  www.win-jackpot.example.org/en/5  m.lucky-slots.example.com/fr/2  lotto-win.example.net/de/4
ads-track.example.org/en/6  m.track-ads.example.com/en/31  www.ad-server.example.net/en/banner  blog.popunder-ads.example.org/en/2
click-tracker.example.com/de/14  banner-ads.example.net/fr/21  www.adult-cams.example.org/en/18  m.adult-x.example.com/en/3
adult-videos.example.net/es/17  blog.hot-porn.example.org/en/6  www.xxx-dates.example.com/de/25  spam-farm.example.net/en/8
m.link-farm.example.org/en/9  www.spam-links.example.com/en/10  cheap-pills.example.net/en/13  m.viagra-shop.example.org/fr/11
replica-watches.example.com/en/sale  www.payday-loans.example.net/en/27  crypto-doubler.example.org/en/30  free-prizes.example.com/es/5
""".split()

# Made-up addresses of ordinary sites.
ALLOWED_EXAMPLES = """
www.daily-news.example.org/en/45  news.example.com/en/world  blog.gardening.example.net/en/12  m.weather.example.org/de/7
python-guide.example.com/en/3  encyclopedia.example.net/en/history  www.university.example.org/en/9  library.example.com/de/5
museum.example.net/fr/8  www.recipes.example.org/en/1  blog.travel.example.com/es/6  forum.example.net/en/14
m.town-council.example.org/en/2  sports-news.example.com/en/31  archive.example.net/en/18  www.health.example.org/fr/4
school.example.com/de/21  blog.photography.example.net/en/17  history.example.org/es/25  m.science.example.com/en/13
theatre.example.net/en/10  blog.music.example.org/en/27  maps.example.com/en/30  www.hospital.example.net/en/11
m.the-north.example.org/en/5  journal.example.com/en/8  the-times.example.net/en/9  blog.economy.example.org/fr/3
novels.example.com/en/6  kitchen.example.net/es/2  other-theory.example.org/en/7  m.weather.example.net/en/20
the-herald.example.com/en/16  motion-other.example.org/en/15  blog.nation.example.net/de/19  rather-thin.example.org/en/22
""".split()


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``, up to query or fragment; empty without one or for null."""
    at = F.locate("://", url)
    rest = F.substring(url, at + 3, F.length(url))
    return F.when(at > 0, F.regexp_extract(rest, r"^[^?#]*", 0)).otherwise("")


def url_host(url: Column) -> Column:
    """Host of an address with A-Z in lower case (port and user stay in it)."""
    host = F.substring_index(after_scheme(url), "/", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of an address, from its first slash; empty if there is none."""
    return F.regexp_extract(after_scheme(url), r"(?s)^[^/]*(/.*)$", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule text whose host is ``host`` or a parent domain and whose path begins ``path``, else null."""

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rule_path)

    names = sorted({rule for _, rule in rules}, key=lambda rule: (-len(rule), rule))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(rule), F.lit(rule)) for rule in names))


def character_grams(value: Column) -> Column:
    """All runs of 3 to 5 characters; digits count as one sign, since numbers say little about a site."""
    characters = F.split(F.regexp_replace(F.lower(value), r"\d+", "0"), "")

    def grams(chars: Column, n: int) -> Column:
        joined = F.transform(chars, lambda c, i: F.array_join(F.slice(chars, i + 1, n), ""))
        return F.filter(joined, lambda gram: F.length(gram) == n)

    return F.flatten(F.transform(F.array(characters), lambda chars: F.concat(*(grams(chars, n) for n in GRAM_LENGTHS))))


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses as (url, blocked)."""
    labelled = [(url, 1.0) for url in BLOCKED_EXAMPLES] + [(url, 0.0) for url in ALLOWED_EXAMPLES]
    rows = [F.struct(F.lit(f"https://{url}").alias("url"), F.lit(label).alias("blocked")) for url, label in labelled]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _features(urls: DataFrame, host: Column, path: Column, name: str) -> DataFrame:
    hashed = HashingTF(inputCol="_grams", outputCol=name, numFeatures=FEATURES, binary=True)
    return hashed.transform(urls.withColumn("_grams", character_grams(F.concat(host, path)))).drop("_grams")


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Logistic regression from rows (url, blocked 0 or 1); rows with nulls are left out."""
    rows = labelled.select("url", "blocked").dropna()
    features = _features(rows, url_host(F.col("url")), url_path(F.col("url")), "features")
    return LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=50).fit(features)


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]] = RULES, url: str = "url"
) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict, block_probability.

    Verdicts are the rule's, or without one the model's (block from 0.5 on).  A
    null address, or one without ``://``, has an empty host and path and is
    judged by the model's prior.  Repeated rows are judged each; null ids are
    kept; other columns are not read.  ``rules`` is a short list."""
    parts = pages.select("page_id", url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = model.transform(_features(parts, F.col("host"), F.col("path"), model.getFeaturesCol()))
    chance = vector_to_array(model.getProbabilityCol())[1]
    by_rule = reduce(lambda found, r: found.when(F.col("rule") == r[1], r[0]), rules, F.when(F.lit(False), ""))
    return judged.select(
        "page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("rule"), chance.alias("block_probability")
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(by_rule, F.when(F.col("block_probability") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "block_probability",
    )


def page_url_verdicts(spark, tables_dir: str) -> DataFrame:
    """Which crawled pages may be used, by their address."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return judge_urls(pages, fit_url_model(example_urls(spark)))
