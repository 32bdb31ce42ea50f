"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule scores a document by a share, such as symbols for each word, and rejects
it from a cutoff on.  Cutoffs are chosen for each language from labelled documents.
A cutoff is allowed if an exact binomial test shows, at the wanted confidence, that
it rejects at most a small share of good documents.  All rules and languages
together share the error probability (Bonferroni); within one rule the cutoffs are
tested from the most lenient on, which needs no further correction.  Of the allowed
cutoffs, a rule takes the one that rejects the most bad documents after
subtracting the good ones.  Where there are too few labels to prove anything, a rule
rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.words import WORD
from tickstream.session import run_folder

MAX_FALSE_REJECTIONS = 0.02
ERROR_PROBABILITY = 0.05
STEPS = 200
RULES = ("symbols", "shouting", "capitals", "repeated_lines", "repeated_words")


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words that lie in a run of five words found twice or more in the text."""
    run = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(5)])
    df = df.withColumn("runs", F.when(F.col("n_words") >= 5, F.transform(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 5, F.lit(0)).cast("int")), run)))
    # Most texts have no repeated run; only the others are sorted to find where they are.
    places = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), places)).drop("runs", "words")
    twice = lambda e, k: F.when((e["h"] == F.get("sorted", k - 1)["h"]) | (e["h"] == F.get("sorted", k + 1)["h"]), e["i"])
    df = df.withColumn("starts", F.array_sort(F.array_compact(F.transform("sorted", twice)))).drop("sorted")
    covered = F.aggregate(
        F.sequence(F.lit(1), F.size("starts") - 1), F.lit(5), lambda n, k: n + F.least(F.lit(5), F.get("starts", k) - F.get("starts", k - 1))
    )
    covered = F.when(F.size("starts") > 1, covered).otherwise(F.lit(0))
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every text of ``docs`` (doc_id, text, lang; more columns are ignored), and the score of each rule in steps.

    A null text counts as empty.
    """
    only = lambda chars: F.length(F.regexp_replace("text", rf"[^{chars}]+", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    df = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.coalesce("text", F.lit("")).alias("text"))
    df = df.select(
        "doc_id", "stratum", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
        only("#*$%&|<>").cast("long").alias("n_symbols"), only("!").alias("bangs"), only("A-Z").alias("capitals"),
    )
    df = df.withColumn("n_words", F.size("words").cast("long")).withColumn("word_chars", F.length(F.concat_ws("", "words")).cast("long"))
    df = df.withColumn("n_lines", F.size("lines")).withColumn("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    df = _repeat_words(df)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    step = lambda part, whole: F.least(F.lit(STEPS), F.floor(F.lit(STEPS) * part / F.greatest(whole, F.lit(1)))).cast("int")
    scores = F.struct(
        step(F.col("n_symbols"), F.col("n_words")).alias("symbols"), step(F.col("bangs"), F.col("n_words")).alias("shouting"),
        step(F.col("capitals"), F.col("word_chars")).alias("capitals"), step(F.col("n_dup_lines"), F.col("n_lines")).alias("repeated_lines"),
        step(F.col("n_repeat_words"), F.col("n_words")).alias("repeated_words"),
    )
    return df.select("doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), scores.alias("scores"))


def at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials that each succeed with probability ``p``."""
    odds = F.log(F.lit(p / (1 - p)))
    none = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    summed = F.aggregate(F.sequence(F.lit(1).cast("long"), k), F.struct(none.alias("term"), none.alias("total")), add)["total"]
    # Half of the probability lies above the mean, so such a count proves nothing and needs no sum.
    return F.when(k >= n * p, 1.0).when(k == 0, F.exp(none)).otherwise(F.exp(summed))


def choose_cutoffs(scored: DataFrame, max_false: float = MAX_FALSE_REJECTIONS, error: float = ERROR_PROBABILITY) -> DataFrame:
    """(stratum, rule, cutoff) from labelled documents: stratum, scores, good.

    Each rule may reject an equal part of ``max_false``, so all rules together keep
    within it.  A rule without an allowed and useful cutoff has no row.
    """
    by_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col("scores")[r].alias("step")) for r in RULES])).alias("s")
    good, bad = F.sum(F.col("good").cast("long")), F.sum((~F.col("good")).cast("long"))
    bins = scored.select("stratum", "good", by_rule).select("stratum", "good", "s.*").groupBy("stratum", "rule", "step").agg(good.alias("good"), bad.alias("bad"))
    whole = Window.partitionBy("stratum", "rule")
    from_top = whole.orderBy(F.desc("step"))
    cuts = bins.select("stratum", "rule", "step", F.sum("good").over(from_top).alias("lost"), F.sum("bad").over(from_top).alias("caught"), F.sum("good").over(whole).alias("n"))
    tests = scored.select("stratum").distinct().agg((F.count("*") * len(RULES)).alias("tests"))
    cuts = cuts.where("step > 0 and caught > lost").join(F.broadcast(tests))
    allowed = cuts.where(at_most(F.col("lost"), F.col("n"), max_false / len(RULES)) <= error / F.col("tests"))
    return allowed.groupBy("stratum", "rule").agg(F.max_by("step", F.struct(F.col("caught") - F.col("lost"), "step")).alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document of ``docs``; ``labels`` has doc_id and quality (1 good, 0 bad).

    ``base_failed`` marks texts with fewer than ten words or more than a fifth of
    them in repeated runs.  ``kept`` is false for those and for documents that a
    rule rejects, which ``rejected_by`` lists.
    """
    folder = run_folder(docs.sparkSession, "quality")
    text_statistics(docs).write.parquet(folder)
    stats = docs.sparkSession.read.parquet(folder)
    labelled = stats.where("not base_failed").join(labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    cutoffs = choose_cutoffs(labelled).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = F.array_compact(F.array(*[F.when(F.col("scores")[r] >= F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    judged = stats.join(cutoffs, "stratum", "left").withColumn("rejected_by", rejected)
    kept = ~F.col("base_failed") & (F.size("rejected_by") == 0)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "rejected_by")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, by rules set from the ``labels`` table."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
