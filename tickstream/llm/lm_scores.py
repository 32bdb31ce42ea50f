"""Score documents by the difference of two n-gram language models.

A target model learns from documents of the wanted kind, a background model from
all documents; its counts are scaled to the target's size, so that the two are
smoothed alike.  Both are bigram models over the words of the corpus.  Each token
costs a model its negative log probability; the background's cost less the
target's, averaged over a document, says how much more the document looks like the
target than like the corpus.  A document that a model has learnt from is taken out
of its counts while it is scored.

A bigram's probability is its share among the occurrences of the word before it,
backed off to the single word's share, which in turn backs off to a uniform one.

Words and pairs are counted under their full 64-bit hashes in tables that grow with
the corpus.  Texts are dealt into blocks of bounded size, and hashes into as many
slices.  A block sends its own counts to each slice, packed, and gets back the
corpus's counts of what other blocks have too, so even the most frequent pair is one
entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import in_chunks, mix, text_bytes, word_hashes
from tickstream.session import run_folder

BLOCK_BYTES = 8 << 20
BACK_OFF = 2.0
_START = np.uint64(0)
_PACKED = pa.schema([("slice", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), ("background", pa.binary()), ("target", pa.binary())])


class Sizes(NamedTuple):
    """Different words of the corpus, all its words, and the words of the target documents."""

    vocabulary: int
    background: int
    target: int


class Tokens(NamedTuple):
    """Numbers of each token's word, of the word before it and of their pair among ``ids``; and the text of each token.

    ``background`` and ``target`` count the ids in all texts and in the target's.
    """

    ids: np.ndarray
    words: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    text: np.ndarray
    counts: np.ndarray
    background: np.ndarray
    target: np.ndarray


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Id of each word, an even number, and the number of words of each text."""
    found = word_hashes(texts)
    return found.hashes & ~np.uint64(1), found.counts()


def _tokens(texts: pa.Table, learnt: np.ndarray) -> Tokens:
    """Tokens of a block; ``learnt`` says which texts the target model learns from.  Each text begins after ``_START``."""
    parts = [_word_ids(batch.column("text")) for batch in in_chunks(texts.select(["text"]).to_batches(), "text")]
    words = np.concatenate([np.zeros(0, dtype=np.uint64), *[p[0] for p in parts]])
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *[p[1] for p in parts]])
    text, first = np.repeat(np.arange(len(counts)), counts), (np.cumsum(counts) - counts)[counts > 0]
    before = np.concatenate(([_START], words[:-1]))[: len(words)]
    before[first] = _START
    pairs = mix(mix(before + np.uint64(1)) + words) | np.uint64(1)
    ids, which = np.unique(np.concatenate(([_START], words, pairs)), return_inverse=True)
    start, words, pairs = which[0], which[1 : len(words) + 1], which[len(words) + 1 :]
    before = np.concatenate(([start], words[:-1]))[: len(words)]
    before[first] = start
    sums = []
    for on in (np.ones(len(counts), dtype=bool), learnt):
        sums.append(sum(np.bincount(x[on[text]], minlength=len(ids)) for x in (words, pairs)))
        sums[-1][start] += int((counts[on] > 0).sum())
    return Tokens(ids, words, before, pairs, text, counts, *sums)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and bytes of each text."""
    for batch in in_chunks(batches, "text"):
        _, ends = text_bytes(batch.column("text"))
        columns = [batch.column("doc_id"), pa.array(_word_ids(batch.column("text"))[1]), pa.array(np.diff(ends, prepend=0))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "words", "bytes"])


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each piece of the texts."""
    for batch in in_chunks(batches, "text"):
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_word_ids(batch.column("text"))[0]).view(np.int64))], names=["id"])


def _learnt(texts: pa.Table, target: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Which texts are among the target's doc_ids."""
    return pc.is_in(texts["doc_id"], value_set=target, skip_nulls=True).to_numpy().astype(bool)


def _packed(rows: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows of slice, block, ordered ids and their counts for both models, the last three compressed.

    Ids become differences, and bytes of the same rank stand together, so that the many zero bytes take no space.
    """
    squeeze = lambda x: pa.compress(x.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)
    rows = [(part, block, len(ids), squeeze(np.diff(ids, prepend=np.uint64(0))), *map(squeeze, counts)) for part, block, ids, *counts in rows if len(ids)]
    return pa.Table.from_arrays([pa.array(c, type=t) for c, t in zip(list(zip(*rows)) or [[]] * 6, _PACKED.types)], schema=_PACKED)


def _unpacked(rows: pa.Table) -> list[np.ndarray]:
    """Ids and their counts for both models, of all rows end to end."""
    sizes, out = rows["n"].drop_null().to_pylist(), []
    for column, kind in (("ids", np.uint64), ("background", np.int64), ("target", np.int64)):
        parts = [np.frombuffer(pa.decompress(x, 8 * n, "zstd"), dtype=np.uint8).reshape(8, -1).T.copy().view(kind)[:, 0] for x, n in zip(rows[column].drop_null().to_pylist(), sizes)]
        out.append(np.concatenate([np.zeros(0, dtype=kind), *[x.cumsum(dtype=kind) if column == "ids" else x for x in parts]]))
    return out


def _counted(n_slices: int):
    """How often a block has each of its words and pairs."""

    def count(key: tuple[pa.Scalar, ...], texts: pa.Table, target: pa.Table) -> pa.Table:
        tokens = _tokens(texts, _learnt(texts, target["id"]))
        # Ids are in order, and so are their slices.
        ends = np.searchsorted((tokens.ids >> np.uint64(32)) * np.uint64(n_slices) >> np.uint64(32), np.arange(n_slices + 1, dtype=np.uint64))
        return _packed([(k, key[0].as_py(), *[x[s:e] for x in (tokens.ids, tokens.background, tokens.target)]) for k, (s, e) in enumerate(zip(ends, ends[1:])) if s < e])

    return count


def _summed(parts: pa.Table) -> pa.Table:
    """The corpus's counts of a slice, for each block those of the ids that other blocks have too."""
    ids, *counts = _unpacked(parts)
    found, which, blocks = np.unique(ids, return_inverse=True, return_counts=True)
    sums = [np.bincount(which, weights=c, minlength=len(found)).astype(np.int64) for c in counts]
    ends, rows = np.cumsum(parts["n"].to_numpy()), []
    for part, block, start, end in zip(parts["slice"].to_pylist(), parts["block"].to_pylist(), [0, *ends], ends):
        own = which[start:end]
        own = own[blocks[own] > 1]
        rows.append((part, block, found[own], *[s[own] for s in sums]))
    return _packed(rows)


def _own(text: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How often each token's id occurs in its own text."""
    _, which, times = np.unique(text << 32 | ids, return_inverse=True, return_counts=True)
    return times[which]


def _scored(sizes: Sizes):
    """Loss of each text of a block under both models."""

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        learnt = _learnt(texts, known["id"])
        tokens = _tokens(texts, learnt)
        # A block knows the count of what no other block has.
        ids, background, target = _unpacked(known)
        at = np.searchsorted(tokens.ids, ids)
        tokens.background[at], tokens.target[at] = background, target
        own_words, own_pairs = _own(tokens.text, tokens.words), _own(tokens.text, tokens.pairs)
        own_before = np.concatenate(([1], own_words[:-1]))[: len(own_words)]
        own_before[(np.cumsum(tokens.counts) - tokens.counts)[tokens.counts > 0]] = 1
        losses = []
        for model, total, scale, out in (
            (tokens.target, sizes.target, 1.0, learnt[tokens.text]),
            (tokens.background, sizes.background, sizes.target / max(sizes.background, 1), True),
        ):
            single = (scale * (model[tokens.words] - out * own_words) + 1) / (scale * (total - out * tokens.counts[tokens.text]) + sizes.vocabulary)
            pair = scale * (model[tokens.pairs] - out * own_pairs) + BACK_OFF * single
            cost = -np.log(pair / (scale * (model[tokens.before] - out * own_before) + BACK_OFF))
            sums = np.bincount(tokens.text, weights=cost, minlength=len(tokens.counts))
            losses.append(pa.array(sums / np.maximum(tokens.counts, 1), mask=tokens.counts == 0))
        return pa.table({"doc_id": texts["doc_id"], "n_words": tokens.counts, "target_loss": losses[0], "background_loss": losses[1]})

    return score


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, score) for every row of ``docs`` (doc_id, text; more columns are ignored).

    ``target`` has the doc_id of each document that the target model learns from.  It
    may grow with the corpus, so it is never broadcast.  Losses are in nats per word.
    A null text or one without words has null losses and score.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "lm-scores")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    target = target.select(F.col("doc_id").cast("long").alias("id")).distinct()

    texts.mapInArrow(_measured, "doc_id long, words long, bytes long").write.parquet(f"{folder}/sizes")
    measured = spark.read.parquet(f"{folder}/sizes")
    n_bytes, background = measured.agg(F.sum("bytes"), F.sum("words")).first()
    wanted = measured.join(target.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id", "left_semi").agg(F.sum("words")).first()[0]
    sizes = Sizes(texts.select("text").mapInArrow(_vocabulary, "id long").distinct().count(), background or 0, wanted or 0)

    n_blocks = (n_bytes or 0) // BLOCK_BYTES + 1
    block = lambda doc_id: F.pmod(F.xxhash64(doc_id), F.lit(n_blocks)).cast("long").alias("block")
    texts = texts.select(block("doc_id"), "doc_id", "text").groupBy("block")
    target = target.select(block("id"), "id")
    packed = "slice long, block long, n long, ids binary, background binary, target binary"
    counts = texts.cogroup(target.groupBy("block")).applyInArrow(_counted(n_blocks), packed)
    known = counts.groupBy("slice").applyInArrow(_summed, packed).unionByName(target, allowMissingColumns=True)
    losses = texts.cogroup(known.groupBy("block")).applyInArrow(_scored(sizes), "doc_id long, n_words long, target_loss double, background_loss double")
    return losses.withColumn("score", F.col("background_loss") - F.col("target_loss"))


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table against those that the ``labels`` table calls good and not toxic."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0")
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), good)
