"""Judge URLs by listed rules, and the others by association rules mined from page quality.

Every page's text is judged by the quality rules for documents, which know nothing of its URL
or of the listed rules; these verdicts serve as labels. Frequent combinations of URL tokens are
mined with Spark's FP-growth; those that predict a verdict with enough support and
confidence, and clearly better than its overall share does, become rules. Each mined rule is filed under its rarest token, so a URL meets
only rules that could match, and is then compared with all of a rule's tokens.

Host labels, folders and parameter names all become tokens. For mining, a URL with more than
12 tokens counts as several with at most 12 each, so none takes part in more than 2**13
combinations, and the number of rules is bounded by that over the least support. Matching
always compares whole URLs.

Defined results for odd input: a null URL, or one without ``://``, has an empty host and
path, no tokens, and is allowed; repeated rows are judged alike; a page without html labels
nothing; with no labelled URLs all that no listed rule blocks is allowed; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.quality import judge_documents
from shelfstar.llm.scratch import written

# (verdict, host and path): a rule holds for its host, all subdomains, and longer paths.
LISTED = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
          ("block", "net/es/"), ("block", "net/fr/"))
DEFAULT = "allow"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
MAX_ERROR = 0.5
BASKET_TOKENS = 12
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def listed_rule(host: Column, path: Column, rules=LISTED) -> Column:
    """The longest rule that fits, as (length, rule, listed verdict), or null."""
    fits = [F.lit(None).cast("struct<length: int, rule: string, listed: string>")]
    for verdict, rule in rules:
        rule_host, _, rule_path = rule.partition("/")
        here = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(here & path.startswith("/" + rule_path), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("listed"))))
    return F.array_max(F.array(*fits))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Sorted distinct tokens of a URL, each marked with its role."""
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    all_of = lambda role, values: F.transform(
        F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(role + "="), v))
    one = lambda role, value: all_of(role, F.array(value))
    tokens = F.concat(
        one("top", F.element_at(labels, -1)),
        one("domain", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")),
        all_of("label", F.slice(labels, F.lit(1), F.greatest(F.size(labels) - 2, F.lit(0)))),
        all_of("folder", F.slice(steps, F.lit(1), F.size(steps) - 1)),
        one("type", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        all_of("parameter", F.transform(F.split(query, "&"), lambda v: F.substring_index(v, "=", 1))),
        one("scheme", F.regexp_extract(url, r"^([a-zA-Z]+)://", 1)))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(tokens)))


def baskets(labelled: DataFrame) -> DataFrame:
    """``items`` of labelled URLs: their tokens, at most BASKET_TOKENS at a time, with the verdict."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens"), F.lit(1)), F.lit(BASKET_TOKENS))
    return labelled.withColumn("start", F.explode(starts)).select(F.concat(
        F.slice("tokens", F.col("start"), F.lit(BASKET_TOKENS)),
        F.array(F.concat(F.lit("verdict="), F.col("verdict")))).alias("items"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, max_error: float = MAX_ERROR) -> DataFrame:
    """Rules (tokens, verdict, confidence, support, key) from (tokens, verdict) rows.

    A rule must be wrong at most ``max_error`` times as often as its verdict would be if given
    to every URL. It is dropped if a shorter one for the same verdict is at least as certain.
    ``key`` is the rule's rarest token.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets(labelled))
    overall = F.col("confidence") / F.col("lift")
    rules = (model.associationRules.where(F.col("consequent")[0].startswith("verdict="))
             .where(1 - F.col("confidence") <= max_error * (1 - overall) + 1e-9)
             .select(F.array_sort("antecedent").alias("tokens"),
                     F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
                     "confidence", "support"))
    single = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("token"), "freq"))
    keyed = (rules.withColumn("token", F.explode("tokens")).join(single, "token")
             .groupBy("tokens", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("freq", "token")).alias("key")))
    # A shorter rule's rarest token is among the longer rule's tokens.
    shorter = keyed.select(F.col("tokens").alias("part"), F.col("verdict").alias("v"),
                           F.col("confidence").alias("c"), F.col("key").alias("shared"))
    redundant = (keyed.withColumn("shared", F.explode("tokens")).join(shorter, "shared").where(
        (F.col("v") == F.col("verdict")) & (F.col("c") >= F.col("confidence"))
        & (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
        .select("tokens", "verdict").distinct())
    return keyed.join(redundant, ["tokens", "verdict"], "left_anti")


def page_text(html: Column) -> Column:
    """The readable text of a page, with a line for each block."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|br|div|li|ul|ol|tr|table|h[1-6]|title|article|footer)\b[^>]*>", "\n")
    text = F.regexp_replace(text, "<[^>]*>", " ")
    for entity, sign in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return text


def page_quality(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, quality): "allow" for pages whose text is good, "block" for the others."""
    lang = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1))
    texts = pages.where("html IS NOT NULL").select(
        F.col("page_id").alias("doc_id"), page_text(F.col("html")).alias("text"), lang.alias("lang"),
        F.lit(None).cast("string").alias("source"))
    return judge_documents(spark, texts).groupBy(F.col("doc_id").alias("page_id")).agg(
        F.when(F.bool_and("kept"), "allow").otherwise("block").alias("quality"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules=LISTED) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page's URL; ``pages`` has page_id, url and html."""
    host, path = host_and_path(F.col("url"))
    parsed = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
              .withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).drop("url"))
    parsed = written(spark, parsed.select("page_id", "host", "path", "tokens", "listed.rule", "listed.listed"))
    mined = written(spark, mine_rules(written(spark, parsed.join(page_quality(spark, pages), "page_id").select(
        "tokens", F.col("quality").alias("verdict")))))
    index = mined.select(F.col("key").alias("token"), F.col("tokens").alias("needed"),
                         "verdict", "confidence", "support")
    best = F.max(F.struct("confidence", "support", "verdict"))["verdict"]
    judged = (parsed.where("listed IS NULL").select("tokens").distinct()
              .withColumn("token", F.explode("tokens")).join(index, "token")
              .where(F.size(F.array_except("needed", "tokens")) == 0)
              .groupBy("tokens").agg(best.alias("mined")))
    return parsed.join(judged, "tokens", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", "mined", F.lit(DEFAULT)).alias("verdict"))
