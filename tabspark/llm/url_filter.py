"""URL filter: fixed rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk by empirical Bayes:
the rate of a suffix leans on the rate of all pages, that of a registered domain on its suffix, and
that of a host on its domain.  How strongly follows from how much the rates below one parent really
differ.  A page is blocked only where even a cautious (lower) bound of its host's rate is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import store, table_path

#: Host, start of the path, verdict.  A rule holds for the host and all its subdomains.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ["ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk"]
MAX_BAD_RATE = 0.5
#: Standard deviations between a rate's mean and its cautious bound.
CAUTION = 1.645


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        fitting = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _suffix_of(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain_of(host: Column) -> Column:
    return F.when(F.substring_index(host, ".", -2).isin(LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2))


def _shrunk(groups: DataFrame, out: str) -> DataFrame:
    """``groups`` (n, bad, prior) with the posterior mean in ``out`` and the weight of all evidence in ``weight``.

    The spread of rates around their priors, beyond what counting alone gives, sets the prior's weight.
    """
    n, p = F.col("n"), F.col("prior")
    spread, chance, room = groups.agg(
        F.sum(n * F.pow(F.col("bad") / n - p, F.lit(2))), F.sum(p * (1 - p)), F.sum(p * (1 - p) * (n - 1))).first()
    alike = min(max(((spread or 0) - (chance or 0)) / room, 0.001), 0.999) if room else 0.001
    weight = (1 - alike) / alike
    return groups.withColumn("weight", n + weight).withColumn(out, (F.col("bad") + weight * p) / F.col("weight"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Bad-page rates of hosts from labelled pages.

    Takes ``host`` and ``bad`` (0 or 1; rows with a null are left out) and returns per host ``host``,
    ``n``, ``bad``, ``rate`` (the posterior mean) and ``bound`` (its cautious lower bound).
    """
    hosts = store(outcomes.where("host IS NOT NULL AND bad IS NOT NULL").groupBy("host")
                  .agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
                  .select("*", _domain_of(F.col("host")).alias("domain"), _suffix_of(F.col("host")).alias("suffix")),
                  "url_filter/hosts")
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    overall = hosts.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(overall)), "suffix_rate")
    domains = hosts.groupBy("suffix", "domain").agg(*counts).join(suffixes.select("suffix", F.col("suffix_rate").alias("prior")), "suffix")
    domains = _shrunk(domains, "domain_rate")
    rated = _shrunk(hosts.join(domains.select("domain", F.col("domain_rate").alias("prior")), "domain"), "rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return rated.select("host", "n", "bad", "rate", F.greatest(F.lit(0.0), F.col("rate") - CAUTION * deviation).alias("bound"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               max_bad_rate: float = MAX_BAD_RATE) -> DataFrame:
    """Allow or block each page by its url.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and
    ``bad_rate`` (the cautious bound for the host, null for hosts without labelled pages, which are
    allowed).  A null url, or one without ``://``, has an empty host and path.  Each row is judged for
    itself, repeated or not; columns other than page_id and url are ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("fit", _longest_rule(F.col("host"), F.col("path"), rules))
    bounds = store(reputation.select("host", F.col("bound").alias("bad_rate")), "url_filter/reputation")
    by_host = F.when(F.col("bad_rate") > max_bad_rate, "block").otherwise("allow")
    return ruled.join(bounds, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"), "bad_rate")


def _text_key(text: Column) -> Column:
    """A hash of all letters and digits of a text, whatever stands between them."""
    return F.xxhash64(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's url by the rules, else by its host's labelled pages.

    A page is labelled if its article is a document with labels; low quality or toxic text is bad.
    """
    pages, documents, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("pages", "documents", "labels"))
    bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1).cast("int")
    known = (documents.select("doc_id", _text_key(F.col("text")).alias("key")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
             .groupBy("key").agg(F.max("bad").alias("bad")))
    article = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*?)</article>", 1), r"(?s)<h1>.*?</h1>|<[^>]*>|&#?\w+;", "")
    outcomes = pages.select(host_of(F.col("url")).alias("host"), _text_key(article).alias("key")).join(store(known, "url_filter/labelled"), "key")
    return judge_urls(pages, host_reputation(outcomes))
