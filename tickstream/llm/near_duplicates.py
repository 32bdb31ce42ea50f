"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Every document is a set of word shingles weighted by 1 + ln(occurrences).  Two
documents are near duplicates if their probability Jaccard similarity, which
compares the weights as probability distributions and equals the plain Jaccard
similarity where all weights are equal, reaches a threshold.

1. Each shingle sends arrivals of a Poisson process, at a rate equal to its
   weight, to random places of the signature; a place keeps the shingle that
   arrives first.  A shingle stops once its next arrival comes after the latest
   kept one.  Two signatures agree in a place with a probability equal to the
   similarity.
2. Exact copies are folded into one representative each.  Bands of places deal
   the representatives into buckets.
3. A bucket does not emit all its pairs.  Its members are paired with two
   leaders: the one with the largest buckets overall, which is the natural centre
   of a cloud of copies, and a random one, which differs from bucket to bucket.
   Pairs whose signatures are far below the threshold are dropped.
4. The exact similarity of the remaining pairs is computed from the texts, and
   connected pairs form a class.
5. Where a bucket still holds several classes, all its members of different
   classes are compared by their signatures, and the texts of those that may
   reach the threshold in the same way as before.  Such buckets come from a long
   passage that many documents share.  A large bucket is cut into blocks, and each
   two blocks are compared on their own, so no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import Words, in_chunks, mix, shingles, word_hashes
from tickstream.operators.components import connected_components
from tickstream.session import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 24
BAND_PLACES = 4
#: Buckets of up to so many documents list their pairs; larger ones are compared in blocks of so many.
FEW = 32
BLOCK = 512
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Text number, hash and weight of every distinct shingle, ordered by text; and the words."""
    words = word_hashes(texts)
    found = shingles(words, size)
    text = np.repeat(np.arange(len(texts)), found.counts())
    order = np.lexsort((found.hashes, text))
    text, hashes = text[order], found.hashes[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)])
    times = np.diff(np.r_[first, len(hashes)])
    return text[first], hashes[first], 1 + np.log(times), words


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, places: int) -> np.ndarray:
    """ProbMinHash signatures, one row of shingle hashes for each text; a text without shingles has zeros."""
    first = np.full(n_texts * places, np.inf)
    kept = np.zeros(n_texts * places, dtype=np.uint64)
    now, seed = np.zeros(len(text)), hashes
    while len(text):
        seed = seed + _STEP
        draw = mix(seed)
        now = now - np.log(((draw >> np.uint64(12)).astype(np.float64) + 1) / 2.0**52) / weights
        place = text * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(first, place, now)
        won = now == first[place]
        kept[place[won]] = hashes[won]
        texts, which = np.unique(text, return_inverse=True)
        latest = first.reshape(n_texts, places)[texts].max(axis=1)
        on = now < latest[which]
        text, hashes, weights, now, seed = text[on], hashes[on], weights[on], now[on], seed[on]
    return kept.reshape(n_texts, places)


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text", 2 << 20):
        text, hashes, weights, words = weighted_shingles(batch.column("text"))
        kept = signatures(text, hashes, weights, batch.num_rows, BANDS * BAND_PLACES)
        full = words.counts() > 0
        band = np.zeros((batch.num_rows, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_PLACES):
            band = mix(band * _STEP + kept[:, k::BAND_PLACES])
        # Copies have the same words in the same order; positions are counted within each text.
        at = np.arange(len(words.hashes)) - np.repeat(words.ends - words.counts(), words.counts())
        sums = []
        for salt in (1, 2):
            terms = mix(words.hashes + (at.astype(np.uint64) * np.uint64(2) + np.uint64(salt)) * _STEP)
            total = np.cumsum(np.r_[np.uint64(0), terms])
            sums.append(total[words.ends] - total[words.ends - words.counts()])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)),
                pa.array(list(band.view(np.int64)), type=pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in kept.astype(np.uint8)], type=pa.binary()),
            ],
            names=["doc_id", "h1", "h2", "bands", "signature"],
        ).filter(pa.array(full))


def probability_jaccard(x_hashes: np.ndarray, x: np.ndarray, y_hashes: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two weighted sets, given as sorted hashes and their weights."""
    both, i, j = np.intersect1d(x_hashes, y_hashes, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    ratio = x[i] / y[j]
    order = np.argsort(ratio)
    ratio, xs, ys = ratio[order], x[i][order], y[j][order]
    # For a shared shingle i, shingle j adds x_j / x_i where its ratio is higher than that of i, else y_j / y_i.
    y_up_to = np.cumsum(ys)[np.searchsorted(ratio, ratio, side="right") - 1]
    x_above = xs.sum() - np.cumsum(xs)[np.searchsorted(ratio, ratio, side="right") - 1]
    only_x, only_y = x.sum() - xs.sum(), y.sum() - ys.sum()
    return float((1 / ((only_x + x_above) / xs + (only_y + y_up_to) / ys)).sum())


def _verified(min_similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text_a", 1 << 20):
            sides = []
            for column in ("text_a", "text_b"):
                text, hashes, weights, _ = weighted_shingles(batch.column(column))
                ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
                sides.append([(hashes[s:e], weights[s:e]) for s, e in zip(ends, ends[1:])])
            close = [probability_jaccard(*a, *b) >= min_similarity - 1e-9 for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(close, type=pa.bool_()))

    return verify


def _least_agreeing(min_similarity: float) -> float:
    """In so many places do the signatures of two documents that reach the similarity agree, up to five standard deviations."""
    places = BANDS * BAND_PLACES
    return places * min_similarity - 5 * (places * min_similarity * (1 - min_similarity)) ** 0.5


def _agreeing(a: str, b: str) -> F.Column:
    """Number of places in which two signatures agree."""
    places = F.sequence(F.lit(1), F.lit(BANDS * BAND_PLACES))
    return F.size(F.filter(places, lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))


def _links(texts: DataFrame, marks: DataFrame, pairs: DataFrame, min_similarity: float, folder: str) -> DataFrame:
    """Those of the ``pairs`` (a, b) that reach the similarity; ``folder`` takes intermediate tables."""
    spark = texts.sparkSession
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(marks.toDF("a", "signature_a"), "a").join(marks.toDF("b", "signature_b"), "b")
    pairs.where(_agreeing("signature_a", "signature_b") >= _least_agreeing(min_similarity)).select("a", "b").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The merge join is what large corpora get anyway; asking for it keeps disk needs in proportion at every size.
    texts.join(wanted.hint("merge"), "doc_id", "left_semi").write.parquet(f"{folder}/texts")
    wanted = spark.read.parquet(f"{folder}/texts")
    both = pairs.join(wanted.toDF("a", "text_a"), "a").join(wanted.toDF("b", "text_b"), "b")
    both.mapInArrow(_verified(min_similarity), "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def _alike(min_similarity: float):
    """Links between two blocks of a bucket, or within one, whose ends differ in class.

    A pair that shares several buckets is compared in the one of their first common band.
    """
    least = _least_agreeing(min_similarity)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, classes, block = (group.column(c).to_numpy() for c in ("doc_id", "class", "block"))
        signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        bands = np.array(group.column("bands").to_pylist(), dtype=np.int64)
        band = int(np.flatnonzero(bands[0] == group.column("bucket")[0].as_py())[0])
        texts, known = group.column("text"), {}

        def shingled(i: int) -> tuple[np.ndarray, np.ndarray]:
            if i not in known:
                known[i] = weighted_shingles(texts.slice(i, 1).combine_chunks())[1:3]
            return known[i]

        low, high = (group.column(c)[0].as_py() for c in ("low", "high"))
        one, same = block == low, low == high
        others = np.flatnonzero(one if same else ~one)
        # Place by place, so that the inner loop runs over neighbours in memory.
        places = np.ascontiguousarray(signs[others].T)
        links = []
        for i in np.flatnonzero(one):
            agree = (places == signs[i][:, None]).sum(axis=0, dtype=np.uint8)
            near = others[(agree >= least) & (classes[others] != classes[i]) & ((ids[others] > ids[i]) | (not same))]
            near = near[(bands[near] == bands[i]).argmax(axis=1) == band]
            links += [(ids[i], ids[j]) for j in near if probability_jaccard(*shingled(i), *shingled(j)) >= min_similarity - 1e-9]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return compare


def _links_between_classes(texts: DataFrame, single: DataFrame, rows: DataFrame, min_similarity: float, folder: str) -> DataFrame:
    """Links (a, b) between different classes of a bucket; ``rows`` has doc_id, bucket and class, ``single`` signature and bands."""
    split = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rows = rows.join(split.select("bucket", "n"), "bucket")

    small = rows.where(F.col("n") <= FEW).groupBy("bucket").agg(F.collect_list(F.struct("doc_id", "class")).alias("members"))
    member = F.col("member")
    others = F.filter("members", lambda m: (m["class"] != member["class"]) & (m["doc_id"] > member["doc_id"]))
    listed = small.select(F.explode("members").alias("member"), "members").select(member["doc_id"].alias("a"), F.explode(others["doc_id"]).alias("b"))
    links = _links(texts, single.select("doc_id", "signature"), listed, min_similarity, folder)

    blocks = F.ceil(F.col("n") / BLOCK)
    large = rows.where(F.col("n") > FEW).withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    large = large.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    large = large.select("doc_id", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "class")
    large = large.join(single.select("doc_id", "signature", "bands"), "doc_id").join(texts, "doc_id")
    large.groupBy("bucket", "low", "high").applyInArrow(_alike(min_similarity), "a long, b long").write.parquet(f"{folder}/large")
    return links.unionByName(texts.sparkSession.read.parquet(f"{folder}/large"))


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, class_id, class_size) for every document of ``docs`` (doc_id, text; more columns are ignored).

    ``class_id`` is the smallest doc_id of the class.  Texts with the same words
    are always one class, shorter texts than a shingle too.  A null text or one
    without words is a class of its own, and so is a text without near duplicate.
    Two documents at the threshold share a bucket with a probability of 0.99999.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    texts.mapInArrow(_prints, "doc_id long, h1 long, h2 long, bands array<long>, signature binary").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    copies = prints.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"))
    prints.select("doc_id", "h1", "h2").join(copies, ["h1", "h2"]).select("doc_id", "rep").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    single = prints.join(copies.where("doc_id = rep").select("doc_id"), "doc_id", "left_semi")

    marks = single.select("doc_id", "signature")

    rows = single.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("drawn")).where("n > 1")
    rows.join(sizes, "bucket").write.parquet(f"{folder}/buckets")
    rows = spark.read.parquet(f"{folder}/buckets")
    weight = rows.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    centres = rows.join(weight, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre"))
    pairs = rows.join(centres, "bucket").select(F.col("doc_id").alias("a"), F.explode(F.array_distinct(F.array("drawn", "centre"))).alias("b"))
    links = _links(texts, marks, pairs, min_similarity, f"{folder}/first")

    found = connected_components(links).toDF("doc_id", "class")
    rows = rows.select("doc_id", "bucket").join(found, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
    links = links.unionByName(_links_between_classes(texts, single, rows, min_similarity, f"{folder}/second"))

    classes = connected_components(links).withColumnRenamed("vertex", "rep")
    members = texts.select("doc_id").join(copies, "doc_id", "left").withColumn("rep", F.coalesce("rep", "doc_id"))
    members = members.join(classes, "rep", "left").select("doc_id", F.coalesce("component", "rep").alias("class_id"))
    return members.join(members.groupBy("class_id").agg(F.count("*").alias("class_size")), "class_id").select("doc_id", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate class: the one with the smallest doc_id."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
