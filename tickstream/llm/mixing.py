"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

1. The words of a source, document after document, are packed into blocks.
2. The output is dealt into shards of equally many slots.  Each slot draws its
   source at random by target weight, so a shard has multinomial source counts.
   The few draws beyond a source's share go to the sources that fell short.
3. The i-th slot of a source takes the block that a pseudorandom permutation of
   the source's blocks gives for i.  Once all blocks are used, the next
   permutation begins.
4. Slots and documents meet by source and block number.

All draws are hashes of position and seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.words import WORD
from tickstream.session import run_folder

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
SHARD_SLOTS = 1024
GROUP_ROWS = 20_000
_ROUNDS = 32


class Mix(NamedTuple):
    """``sizes``: doc_id, source, size. ``sources``: no, source, source_size, target. ``pieces``: doc_id, no, block, first, words. ``slots``: shard, no, block."""

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame
    slots: DataFrame


def _shares(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Target words of every source: shares by weight, cut at ``max_repeats`` times the source and reshared."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = sizes.withColumn("no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("int"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = numbered.withColumn("weight", F.element_at(cycle, (F.col("no") - 1) % len(weights) + 1)).withColumn("most", F.col("source_size") * float(max_repeats))
    # Taking sources in the order in which they reach their limit, the level at which
    # the rest share what is left is highest where exactly the right ones are cut.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "no")
    cut = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levelled = numbered.withColumn("level", (F.sum("source_size").over(everything) - cut) / rest)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return levelled.select("no", "source", "source_size", target.alias("target"))


def _running(rows: DataFrame, group: Column, order: str, value: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over earlier rows of the same ``no``, group by group, so that none is long."""
    rows = rows.withColumn("grp", group)
    totals = rows.groupBy("no", "grp").agg(F.sum(value).alias("t"))
    earlier = Window.partitionBy("no").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("no", "grp", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("no", "grp").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(totals, ["no", "grp"]).withColumn("start", F.col("start") + F.col("base")).drop("grp", "base")


def _in_range(rows: DataFrame, at: str, ranges: DataFrame, total: int) -> DataFrame:
    """Join each row to the range (lo, hi) that holds its ``at``, by equal bins."""
    width = max(1, total // 4096)
    ranges = ranges.where("hi > lo").withColumn("bin", F.explode(F.sequence(F.expr(f"lo div {width}"), F.expr(f"(hi - 1) div {width}"))))
    return rows.withColumn("bin", F.expr(f"{at} div {width}")).join(ranges, "bin").where(f"{at} >= lo and {at} < hi").drop("bin", "lo", "hi")


def _permuted(i: str, n: str, *seed: str) -> Column:
    """Where a pseudorandom permutation of 0 to n - 1 sends i (swap-or-not shuffle)."""

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *seed), F.col(n)) - x, F.col(n))
        return F.when(F.xxhash64(F.greatest(x, other), turn, *seed) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), F.col(i), swap)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 0) -> Mix:
    """Plan a mix as long as ``docs`` (doc_id, text, source; more columns are ignored).

    Sources in code-point order, null last, get ``weights`` in turn.  A document
    without words, or with a null text, has no pieces.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select(F.col("doc_id").cast("long"), "source", size.alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    _shares(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    blocks = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    quota = F.least(F.col("blocks") * max_repeats, F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    quotas = sources.where("source_size > 0").withColumn("blocks", blocks).withColumn("quota", quota)
    everything_before = Window.orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    quotas = quotas.withColumn("lo", F.coalesce(F.sum("quota").over(everything_before), F.lit(0))).select("no", "blocks", "quota", "lo").withColumn("hi", F.expr("lo + quota"))
    total = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]

    drawn = spark.range(total).select(F.expr(f"id div {SHARD_SLOTS}").alias("shard"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(1, total))).alias("at"))
    drawn = _in_range(drawn, "at", quotas.select("no", "lo", "hi"), total).groupBy("no", "shard").agg(F.count("*").alias("n"))
    drawn = _running(drawn, F.expr(f"shard div {GROUP_ROWS}"), "shard", "n")
    drawn.write.parquet(f"{folder}/drawn")
    drawn = spark.read.parquet(f"{folder}/drawn")

    # Number the draws beyond each quota and the places left below the others.
    balance = quotas.join(drawn.groupBy("no").agg(F.sum("n").alias("n")), "no", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    over, under = F.greatest(F.expr("n - quota"), F.lit(0)), F.greatest(F.expr("quota - n"), F.lit(0))
    balance = balance.select("no", "blocks", "quota", "n", over.alias("over"), under.alias("under"))
    balance = balance.withColumn("over_lo", F.coalesce(F.sum("over").over(everything_before), F.lit(0))).withColumn("lo", F.coalesce(F.sum("under").over(everything_before), F.lit(0)))
    slots = drawn.select("no", "shard", F.posexplode(F.expr("sequence(start, start + n - 1)")).alias("k", "i")).join(balance.select("no", "quota", "over_lo"), "no")
    within = slots.where("i < quota").select("no", "shard", "i")
    moved = slots.where("i >= quota").select("shard", F.expr("over_lo + i - quota").alias("at"))
    moved = _in_range(moved, "at", balance.select("no", "n", "lo", F.expr("lo + under").alias("hi"), F.col("lo").alias("base")), total)
    slots = within.unionByName(moved.select("no", "shard", F.expr("n + at - base").alias("i"))).join(quotas.select("no", "blocks"), "no")
    slots = slots.select("no", "shard", "blocks", F.expr("i % blocks").alias("i"), F.expr(f"i div blocks + {seed}").alias("turn"))
    slots = slots.select("shard", "no", _permuted("i", "blocks", "no", "turn").alias("block"))

    groups = max(1, sized.count() // GROUP_ROWS)
    same_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    placed = sized.where("size > 0").alias("d").join(sources.alias("s"), same_source).select("doc_id", "no", "size")
    placed = _running(placed, F.pmod(F.xxhash64("doc_id"), F.lit(groups)), "doc_id", "size")
    pieces = placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    pieces = pieces.select("doc_id", "no", "block", first.alias("first"), (last - first).alias("words"))
    return Mix(sized, sources, pieces, slots)


def taken_pieces(mix: Mix) -> DataFrame:
    """The pieces that the mix takes and how many ``times``: doc_id, first, words, times."""
    times = mix.slots.groupBy("no", "block").agg(F.count("*").alias("times"))
    return mix.pieces.join(times, ["no", "block"]).select("doc_id", "first", "words", "times")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each document's taken words, in a row for each time that words of it are taken.

    Rows keep the columns of ``docs``; ``n_chars`` is counted anew.  A document
    that is taken whole keeps its text as it is, else the taken parts keep the
    white space between their words.
    """
    parts = taken_pieces(mix_sources(docs)).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("parts"), F.sum("words").alias("covered"))
    rows = docs.join(parts, "doc_id").withColumn("turn", F.explode(F.sequence(F.lit(1), F.array_max("parts.times").cast("int"))))
    rows = rows.withColumn("parts", F.expr("filter(parts, p -> p.times >= turn)"))
    whole = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]) == F.regexp_count("text", F.lit(WORD))
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    some = F.expr("concat_ws('', flatten(transform(parts, p -> slice(split_words, cast(p.first as int) + 1, cast(p.words as int)))))")
    rows = rows.withColumn("whole", whole).withColumn("split_words", F.when(~F.col("whole"), words)).withColumn("text", F.when(F.col("whole"), F.col("text")).otherwise(some))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document of the ``documents`` table, next to its source's target."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = taken_pieces(mix).groupBy("doc_id").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    rows = mix.sizes.alias("d").join(mix.sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    return rows.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
