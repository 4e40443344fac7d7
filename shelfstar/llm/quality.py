"""Quality rules: fixed word-count and repetition limits, then robust multivariate outliers.

Every document is reduced to a few text statistics. Within each language and
source, a minimum-covariance-determinant (MCD) estimate describes the bulk of
the documents: starting from medians and median deviations, concentration
steps re-estimate mean and covariance from the half of the documents that lie
closest, which lowers the determinant at each step. Documents whose Mahalanobis
distance from that bulk exceeds a chi-square quantile are rejected.

Everything runs as DataFrame expressions: texts are read once, and the
statistics (a few numbers per document) are what the estimation passes read.

Defined results for odd input: a null text counts as an empty one; a null
language or source forms its own group. A source with too few documents to estimate from
is judged by an estimate over all documents of its language, and a language with too few by
one over all documents. Only a corpus that is too small as a whole is kept without a distance.
Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.scratch import written

WHITE_SPACE = " \\t-\\r"  # as a character class; so are the symbols
SYMBOLS = "#*$%&|<>"
WINDOW = 3
POSITION_BITS = 28

STATISTICS = ("word_length", "symbols", "duplicate_lines", "repetition", "vocabulary")
# Smallest spread each statistic is given, in its transformed unit. Many groups
# hold a constant statistic (no symbols at all), whose covariance is singular, and one
# repeated line in a short text is no defect.
FLOORS = {"word_length": 0.05, "symbols": 0.05, "duplicate_lines": 0.15, "repetition": 0.15,
          "vocabulary": 0.05}
COVERAGE = 0.5
STEPS = 4
MIN_GROUP = 60
# Chi-square quantile with 5 degrees of freedom at 1 - 1e-6. Text statistics have
# heavier tails than a normal distribution, so the cut lies far outside the bulk.
MAX_DISTANCE = 35.9


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of three found twice or more in the text.

    Part of each window's hash is packed with its position into one number, as
    plain numbers sort fast and leave possible repeats side by side. Only those are
    compared by their whole hash. A repeated window covers the words up to the start
    of the next repeated one.
    """
    windows = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    part = lambda x: F.shiftright(x, POSITION_BITS)

    def repeated(whole: Column, packed: Column) -> Column:
        alike = lambda p, i: F.coalesce(part(F.get(packed, i)) == part(p), F.lit(False))
        possible = F.transform(
            F.filter(packed, lambda p, i: alike(p, i - 1) | alike(p, i + 1)),
            lambda p: p.bitwiseAND(F.lit(2 ** POSITION_BITS - 1)).cast("int"))
        pairs = F.sort_array(F.transform(
            possible, lambda i: F.struct(F.get(whole, i).alias("w"), i.alias("i"))))
        same = lambda a, p, i: F.coalesce(F.get(a, i)["w"] == p["w"], F.lit(False))
        starts = bind(pairs, lambda a: F.sort_array(F.transform(
            F.filter(a, lambda p, i: same(a, p, i - 1) | same(a, p, i + 1)), lambda p: p["i"])))
        return bind(starts, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(
                F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def counted(whole: Column) -> Column:
        packed = F.sort_array(F.transform(
            whole, lambda w, i: F.shiftleft(part(w), POSITION_BITS).bitwiseOR(i.cast("long"))))
        any_alike = lambda p: F.exists(
            F.zip_with(p, F.slice(p, F.lit(2), F.greatest(F.size(p), F.lit(1))),
                       lambda a, b: part(a) == part(b)), lambda x: x)
        return bind(packed, lambda p: F.when(any_alike(p), repeated(whole, p))
                    .otherwise(F.lit(0).cast("long")))

    return bind(windows, counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document with its word, symbol, line and repetition counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE_SPACE}]"))
    hashes = F.transform(F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != ""),
                         lambda w: F.xxhash64(w))
    of_words = bind(hashes, lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        F.size(F.array_distinct(h)).cast("long").alias("n_distinct_words"),
        repeated_words(h).alias("n_repeat_words")))
    of_lines = bind(lines, lambda a: F.struct(
        F.size(a).cast("long").alias("n_lines"),
        (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", "lang", "source", of_words.alias("words"), of_lines.alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(f"[{WHITE_SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    ).select("doc_id", "lang", "source", "words.*", "lines.*", "word_chars", "n_symbols")


def transformed() -> dict[str, Column]:
    """The statistics as a vector whose bulk is roughly symmetric."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "duplicate_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        "repetition": F.sqrt(F.col("n_repeat_words") / words),
        # Heaps' law: distinct words grow as a power of all words.
        "vocabulary": F.log(F.greatest(F.col("n_distinct_words"), F.lit(1)).cast("double"))
        / F.log(words + 1),
    }


def _solved() -> list[Column]:
    """Offsets from the mean, whitened by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    names = STATISTICS
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for j in range(i):
            rest = rest - F.col(f"l_{a}_{names[j]}") * F.col(f"z_{names[j]}")
        solved.append(rest / F.col(f"l_{a}_{a}"))
    return solved


def with_distance(rows: DataFrame) -> DataFrame:
    for a, z in zip(STATISTICS, _solved()):
        rows = rows.withColumn(f"z_{a}", z)
    return rows.withColumn("distance", sum((F.col(f"z_{a}") ** 2 for a in STATISTICS), F.lit(0.0)))


def with_factor(moments: DataFrame) -> DataFrame:
    """Cholesky factor of each group's covariance, column by column."""
    for i, a in enumerate(STATISTICS):
        for j, b in enumerate(STATISTICS[:i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for k in STATISTICS[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            if a == b:
                # The floor keeps the factor real when a statistic is constant.
                value = F.sqrt(F.greatest(rest, F.lit(FLOORS[a] ** 2)))
            else:
                value = rest / F.col(f"l_{b}_{b}")
            moments = moments.withColumn(f"l_{a}_{b}", value)
    return moments


def _start(spark: SparkSession, stats: DataFrame) -> DataFrame:
    """First estimate of each group: medians, and median deviations as a diagonal."""
    medians = written(spark, stats.groupBy("group").agg(
        *[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in STATISTICS]))
    deviations = stats.join(medians, "group").groupBy("group").agg(
        *[F.first(f"mean_{a}").alias(f"mean_{a}") for a in STATISTICS],
        *[(1.4826 * F.percentile_approx(F.abs(F.col(a) - F.col(f"mean_{a}")), 0.5, 1000))
          .alias(f"mad_{a}") for a in STATISTICS])
    covariance = {f"cov_{a}_{b}": F.col(f"mad_{a}") ** 2 if a == b else F.lit(0.0)
                  for i, a in enumerate(STATISTICS) for b in STATISTICS[:i + 1]}
    return with_factor(deviations.withColumns(covariance))


def _concentrate(spark: SparkSession, stats: DataFrame, estimate: DataFrame) -> DataFrame:
    """Mean and covariance of the share of each group that lies closest to ``estimate``."""
    near = with_distance(stats.join(estimate, "group")).select("group", "distance", *STATISTICS)
    cut = written(spark, near.groupBy("group").agg(
        F.percentile_approx("distance", COVERAGE, 1000).alias("cut")))
    core = near.join(cut, "group").where(F.col("distance") <= F.col("cut"))
    moments = core.groupBy("group").agg(
        *[F.avg(a).alias(f"mean_{a}") for a in STATISTICS],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}")
          for i, a in enumerate(STATISTICS) for b in STATISTICS[:i + 1]])
    return with_factor(moments)


def _scaled(stats: DataFrame, estimate: DataFrame) -> DataFrame:
    """Factor that makes the median squared distance that of a chi-square variable (5 degrees)."""
    median = with_distance(stats.join(estimate, "group")).groupBy("group").agg(
        F.percentile_approx("distance", 0.5, 1000).alias("median"))
    return estimate.join(median, "group").withColumn(
        "scale", F.greatest(F.col("median") / 4.3515, F.lit(1.0)))


def _covering_groups() -> list[Column]:
    """Names of the groups a document belongs to: its source in its language, its language, all."""
    return [F.to_json(F.array(*keys)) for keys in (
        [F.col("lang_key"), F.col("source_key")], [F.col("lang_key")], [F.lit("*")])]


def _judging_groups(stats: DataFrame) -> DataFrame:
    """The smallest group with enough documents, for each language and source."""
    sources = stats.groupBy("lang_key", "source_key").agg(
        F.count_if(~F.col("base_failed")).alias("of_source"))
    languages = sources.groupBy("lang_key").agg(F.sum("of_source").alias("of_language"))
    source, language, everything = _covering_groups()
    return sources.join(languages, "lang_key").select(
        "lang_key", "source_key", F.when(F.col("of_source") >= MIN_GROUP, source)
        .when(F.col("of_language") >= MIN_GROUP, language).otherwise(everything).alias("group"))


def judge_documents(spark: SparkSession, docs: DataFrame, max_distance: float = MAX_DISTANCE,
                    min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` marks documents below ``min_words`` or with more than
    ``max_repeat_percent`` of their words in repeated windows. The others are
    ``kept`` unless they lie outside the bulk of their source, or of the wider group that
    stands in for a small one.
    """
    counted = written(spark, text_statistics(docs))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    # coalesce() alone would merge a null source with one that is named so.
    part = lambda c: F.when(F.col(c).isNull(), "-").otherwise(F.concat(F.lit("+"), F.col(c)))
    stats = counted.withColumn("base_failed", base_failed).withColumns(transformed())
    stats = stats.withColumns({"lang_key": part("lang"), "source_key": part("source")})
    groups = written(spark, _judging_groups(stats))
    # An estimate draws on every document it covers, not only on those it judges.
    judged = written(spark, stats.where(~F.col("base_failed")).select(
        F.explode(F.array(*_covering_groups())).alias("group"), *STATISTICS)
        .join(groups.select("group").distinct(), "group", "left_semi"))
    stats = written(spark, stats.join(groups, ["lang_key", "source_key"]).drop("lang_key", "source_key"))
    enough = judged.groupBy("group").count().where(F.col("count") >= MIN_GROUP).select("group")
    estimate = written(spark, _start(spark, judged).join(enough, "group", "left_semi"))
    for _ in range(STEPS):
        estimate = written(spark, _concentrate(spark, judged, estimate))
    estimate = written(spark, _scaled(judged, estimate))
    measured = with_distance(stats.join(estimate, "group", "left")).withColumn(
        "distance", F.col("distance") / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", "base_failed", kept.alias("kept"), "distance")
