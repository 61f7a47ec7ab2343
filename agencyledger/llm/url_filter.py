"""Judging page addresses by rules and, where none fits, by boosted trees.

The trees see only how an address is written: lengths, depth, digits,
entropy, parameters, and how often other hosts with the same ending were
blocked among the labelled addresses.  No feature is made from a host's own
label, so what the trees learn carries over to hosts never seen.

Where no labels are given, weak signs label the pages at hand: words in the
host's name, the page's own text, pages that are links and little else, and
addresses that hand on to another one.  Labels, features, training and scoring
are DataFrame and SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agencyledger.llm.text import WORD, ascii_lower
from agencyledger.operators.joins import join_to_summary
from agencyledger.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Words that gambling, pharmacy, adult and advertising hosts put in their names.
SUSPECT_WORDS = ("ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "jackpot", "loan", "loans",
                 "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "track", "tracker", "viagra", "xxx")

# Those of them that plain prose hardly uses.
SUSPECT_PROSE = ("bingo", "casino", "jackpot", "pharmacy", "poker", "porn", "slots", "viagra", "xxx")
HANDS_ON = r"(?i)[?&](url|redirect|redir|goto|out|click_?id|aff|aff_?id|affiliate)="

TRAINING_ROWS = 20_000
FEATURES = ["length", "host_length", "depth", "host_parts", "digits", "hyphens", "entropy", "parameters", "ending_rate"]


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def address(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def matching_rule(rules: list[Rule], what) -> Column:
    """``what(rule)`` of the longest of ``rules`` that fits the columns host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(what(rule))).otherwise(found)
    return found


def ending(host: Column) -> Column:
    """What a host name shares with others: its last two parts, or the last where it has no more than two."""
    return F.when(F.regexp_count(host, F.lit("[.]")) > 1, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def entropy(text: Column) -> Column:
    """Bits per character of a short text."""
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c == "", 0.0).otherwise(
        (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)))
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def suspect_host(host: Column) -> Column:
    """1 where a word of the host name is one of ``SUSPECT_WORDS``, else 0."""
    named = F.split(F.regexp_replace(host, r"[^a-z]+", " "), " ")
    return F.arrays_overlap(named, F.array(*[F.lit(w) for w in SUSPECT_WORDS])).cast("double")


def weak_label(host: Column, url: Column, html: Column | None) -> Column:
    """1 where the signs against a page add up to two or more, else 0.

    A suspect host name or a text with three suspect words, one in a hundred
    at least, count two; a page with fewer than three words a link and an
    address that hands on to another count one.
    """
    signs = 2 * suspect_host(host) + F.coalesce(url.rlike(HANDS_ON), F.lit(False)).cast("double")
    if html is not None:
        html = F.coalesce(html, F.lit(""))
        prose = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>", " ")
        words, links = F.regexp_count(prose, F.lit(WORD)), F.regexp_count(html, F.lit(r"(?i)<a\s"))
        suspect = F.regexp_count(prose, F.lit(rf"(?i)\b({'|'.join(SUSPECT_PROSE)})\b"))
        signs += 2 * ((suspect >= 3) & (suspect * 100 >= words)).cast("double") + (words < 3 * links).cast("double")
    return (signs >= 2).cast("double")


def with_features(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the columns of ``FEATURES``; ``hosts`` is from :func:`block_counts`."""
    url = F.coalesce("url", F.lit(""))
    out = urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "host_parts": F.regexp_count("host", F.lit("[^.]+")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")), "entropy": entropy(F.col("host")),
        "parameters": F.regexp_count(url, F.lit("[?&][^&#=]+=")), "ending": ending(F.col("host"))})
    endings = hosts.groupBy("ending").agg(F.sum("blocked").alias("all_blocked"), F.sum("n").alias("all_n"))
    out = join_to_summary(out, endings, ["ending"], "left")
    out = join_to_summary(out, hosts.drop("ending"), ["host"], "left")

    def others(every: str, own: str) -> Column:
        return F.coalesce(every, F.lit(0)) - F.coalesce(own, F.lit(0))
    return out.withColumn("ending_rate", others("all_blocked", "blocked") / (others("all_n", "n") + 5.0)) \
        .drop("ending", "all_blocked", "all_n", "blocked", "n")


def block_counts(labelled: DataFrame) -> DataFrame:
    """Labelled and blocked addresses of every host, with the host's ending."""
    return labelled.groupBy("host").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")) \
        .withColumn("ending", ending(F.col("host")))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Verdict on every page's address.

    ``labelled`` has ``url`` and ``label`` (1 to block).  Without it, ``pages``
    are labelled by :func:`weak_label`, which also reads ``html_col`` where there
    is one.  An address with several labels counts as blocked if one says so.
    The trees are fitted on about ``training_rows`` labelled addresses, chosen
    by a hash, the rates on all.  Returns one row per row of ``pages``, repeated
    ones too: ``page_id``, ``host``, ``path``, ``rule`` (null where none fits)
    and ``verdict``.  If all labels agree, that label is the verdict.
    """
    checkpoint_root(pages.sparkSession)
    host, path = address(F.col("url"))
    urls = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url")) \
        .withColumn("host", host).withColumn("path", path)
    if labelled is None:
        html = pages[html_col] if html_col in pages.columns else None
        labelled = pages.select(pages[url_col].alias("url"), weak_label(address(pages[url_col])[0], pages[url_col], html).alias("label"))
    known = labelled.groupBy("url").agg(F.max(F.col("label").cast("double")).alias("label")) \
        .withColumn("host", host).withColumn("path", path).checkpoint()
    hosts = block_counts(known).checkpoint()
    total, low, high = known.agg(F.count("*"), F.min("label"), F.max("label")).first()

    named = urls.withColumn("rule", matching_rule(rules, lambda r: r.name)) \
        .withColumn("ruled", matching_rule(rules, lambda r: r.verdict))
    if low == high:
        judged = named.withColumn("prediction", F.lit(low or 0.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < 1_000_000 * min(1.0, training_rows / total)
        trees = GBTClassifier(maxIter=10, maxDepth=3, seed=3).fit(vectors.transform(with_features(known.where(chosen), hosts)))
        judged = trees.transform(vectors.transform(with_features(named, hosts)))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("prediction") > 0, BLOCK).otherwise(ALLOW)).alias("verdict"))
