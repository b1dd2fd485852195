"""Quality rules: plain text statistics, and robust multivariate outliers among them.

The statistics come from each text's words and lines. Within each language and
source, a minimum covariance determinant estimate (the mean and covariance of the
most compact three quarters of the documents) describes ordinary texts; documents at
a large Mahalanobis distance from it are rejected. All steps are DataFrame
aggregations and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import stored, table

WINDOW = 5
#: Share of a group's documents that the estimate rests on.
COVERAGE = 0.75
#: Makes the covariance of the central 75% of a normal sample in four dimensions consistent with that of all.
CONSISTENCY = 1.49
#: Chi-squared quantile, four degrees of freedom, that one ordinary text in ten thousand exceeds.
CUTOFF = 23.5
#: Transformed statistics, each with the least standard deviation that counts as a real difference.
SPREAD = {"symbols": 0.06, "capitals": 0.06, "repeats": 0.12, "word_length": 0.08}
_BLANK = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` columns other than the text, with the plain statistics of each text (null: no words).

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in windows of five words found twice or more in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(
        "doc_id", "lang", "source", F.array_remove(F.split(text, _BLANK), "").alias("words"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"))
    hashed = first.select(
        "doc_id", "lang", "source", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("marks"))
    windows = F.when(F.size("marks") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("marks") - WINDOW),
        lambda i: F.xxhash64(*[F.get("marks", i + k) for k in range(WINDOW)])))
    return (hashed.withColumn("windows", windows).drop("marks")
            .withColumn("n_repeat_words", F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"), _covered("windows")).otherwise(0).cast("long"))
            .drop("windows"))


def _covered(windows: str) -> Column:
    """Number of words under windows whose fingerprint occurs more than once."""
    return F.expr(f"""
        aggregate(
          array(sort_array(transform({windows}, (mark, at) -> struct(mark, at)))),
          0L,
          (_, ranked) -> aggregate(
            array(sort_array(array_compact(transform(ranked, (w, k) ->
              if(w.mark <=> get(ranked, k - 1).mark or w.mark <=> get(ranked, k + 1).mark, w.at, null))))),
            0L,
            (_, places) -> aggregate(
              transform(places, (at, k) -> least({WINDOW}, coalesce(get(places, k + 1) - at, {WINDOW}))),
              0L, (total, n) -> total + n)))""")


def _transformed(stats: DataFrame) -> DataFrame:
    """Shares as angles, the mean word length as a logarithm; short texts lean towards ordinary values."""
    angle = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), part / (whole + 20))))
    return stats.withColumns({
        "symbols": angle(F.col("n_symbols"), F.col("word_chars")),
        "capitals": angle(F.col("n_capitals"), F.col("word_chars")),
        "repeats": angle(F.col("n_repeat_words"), F.col("n_words")),
        "word_length": F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20))})


def _distance(names: list[str]) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Cholesky factor and whitened differences, as columns in order, and the squared distance."""
    factor, white = {}, {}
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"cov_{b}_{a}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            factor[f"l_{i}_{j}"] = F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}")
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}") - sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}") for k in range(i)), F.lit(0.0))
        white[f"w_{i}"] = rest / F.col(f"l_{i}_{i}")
    return factor, white, sum((F.col(w) * F.col(w) for w in white), F.lit(0.0))


def _measured(rows: DataFrame, groups: DataFrame) -> DataFrame:
    factor, white, distance = _distance(list(SPREAD))
    for name, column in factor.items():
        groups = groups.withColumn(name, column)
    rows = rows.join(groups, "group")
    for name, column in white.items():
        rows = rows.withColumn(name, column)
    return rows.withColumn("distance", distance)


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group; differences below SPREAD count as noise of every text."""
    names = list(SPREAD)
    pairs = [(a, b) for i, b in enumerate(names) for a in names[:i + 1]]
    return rows.groupBy("group").agg(
        *[F.avg(a).alias(f"mean_{a}") for a in names],
        *[(CONSISTENCY * F.covar_pop(a, b) + F.lit(SPREAD[a] ** 2 if a == b else 0.0)).alias(f"cov_{a}_{b}") for a, b in pairs])


def compact_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each ``group`` over the SPREAD columns.

    Starts from the documents nearest to the group's medians, then alternates
    between estimating and keeping the nearest COVERAGE, as long as determinants fall.
    """
    names = list(SPREAD)
    medians = rows.groupBy("group").agg(*[F.percentile(F.round(a, 3), 0.5).alias(f"mean_{a}") for a in names])
    start = medians.select("group", *[f"mean_{a}" for a in names], *[
        F.lit(SPREAD[a] ** 2 if a == b else 0.0).alias(f"cov_{a}_{b}") for i, b in enumerate(names) for a in names[:i + 1]])
    groups, size = stored(start, "estimates"), None
    while True:
        ranked = _measured(rows, groups).withColumn("ring", F.round(F.log1p("distance"), 3))
        edge = ranked.groupBy("group").agg(F.percentile("ring", COVERAGE).alias("edge"))
        nearest = ranked.select("group", "ring", *names).join(edge, "group").where("ring <= edge")
        after = stored(_estimate(nearest), "estimates")
        factor, _, _ = _distance(names)
        sized = after
        for name, column in factor.items():
            sized = sized.withColumn(name, column)
        now = sized.agg(F.sum(sum((F.log(f"l_{i}_{i}") for i in range(len(names))), F.lit(0.0)))).first()[0]
        if now is None or size is not None and now > size - 1e-6 * abs(size):
            return after if size is None else groups
        groups, size = after, now


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for each document that ``docs`` has.

    ``base_failed``: fewer than 10 words, or more than a fifth of them repeated.
    ``kept``: false for those, and for outliers (``distance`` above CUTOFF) among the
    remaining documents of the same language and source; null languages and sources
    are groups too. Repeated rows are judged alike.
    """
    stats = stored(text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))), "statistics")
    rows = _transformed(stats).withColumn("group", F.to_json(F.struct("lang", "source")))
    groups = compact_estimates(rows.where("not base_failed").select("group", *SPREAD))
    passed = _measured(rows.where("not base_failed"), groups).select(
        *stats.columns, "distance", (F.col("distance") <= CUTOFF).alias("kept"))
    failed = stats.where("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return passed.union(failed)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "source", "distance")
