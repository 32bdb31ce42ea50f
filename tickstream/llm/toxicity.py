"""Score documents for toxicity and find the sentences that cause it.

Only whole documents are labelled, so the model learns from bags of sentences.  Each
sentence has its own chance of being toxic, and a document is toxic if any of its
sentences is (noisy-or).  One toxic sentence thus suffices however long the text is,
and training on the labels of documents shows which sentences carry them.

A sentence's chance rises with the words in it and with their beginnings, which stand
for families of words; a sentence without any word that the model knows is clean.  The
model knows only words that are more frequent in toxic texts than chance explains.
Nothing but the text goes into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.language_id import held_out
from tickstream.llm.words import in_chunks, mix, text_bytes
from tickstream.session import run_folder

SAMPLE_TEXTS = 10_000
SAMPLE_CHARS = 16_000_000
LONGEST_TEXT = 100_000
OFFENDING = 0.5
TOXIC_FROM = 0.3
_PIECE = 1 << 20
#: A sentence's score without known words, and the chance of a toxic text without any toxic sentence.
_BASE = -4.0
_LEAK = 0.001
#: The low bits of a key hold a sentence's number, the others a word's hash.
_BITS = 24
#: A word counts with its first 4, 5, 6, 8 and 16 bytes.
_BEGINNINGS = (4, 5, 6, 8, 16)
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n")] = True
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class ToxicityModel(NamedTuple):
    """Hashes of the words that matter, in order, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


class Sentences(NamedTuple):
    """Where each sentence of a piece of text begins (and the piece ends), and the sentence and hash of each word beginning."""

    starts: np.ndarray
    sentence: np.ndarray
    hashes: np.ndarray


def _sentences(data: np.ndarray, text_starts: np.ndarray) -> Sentences:
    """Split lower-case UTF-8 bytes; every text begins a sentence."""
    starts = np.union1d(np.flatnonzero(_ENDS[data]) + 1, np.concatenate(([0], text_starts)))
    starts = starts[starts < len(data)]
    letters = _LETTERS[data]
    before = np.concatenate(([False], letters[:-1]))[: len(data)]
    before[starts] = False
    words = np.flatnonzero(letters & ~before)
    sentence = np.searchsorted(starts, words, side="right") - 1
    inside, found, out = np.ones(len(words), dtype=bool), np.zeros(len(words), dtype=np.uint64), []
    last = np.append(starts, len(data))[sentence + 1]
    for k in range(max(_BEGINNINGS)):
        at = np.minimum(words + k, max(len(data) - 1, 0))
        inside &= (words + k < last) & letters[at]
        found = np.where(inside, found * np.uint64(0x100000001B3) + data[at] + np.uint64(1), found)
        if k + 1 in _BEGINNINGS:
            out.append(mix(found + np.uint64((k + 1) << 56)) >> np.uint64(_BITS))
    return Sentences(np.append(starts, len(data)), np.tile(sentence, len(out)), np.concatenate(out))


def _pieces(ends: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes into pieces of about a megabyte after a text or sentence, or inside a sentence of more than that at a space."""
    start = 0
    while start < len(data):
        stop = start + _PIECE
        if stop >= len(data):
            stop = len(data)
        else:
            text_end = ends[np.searchsorted(ends, stop, side="right") - 1] if ends[0] <= stop else 0
            part = data[start:stop]
            for cuts in (np.flatnonzero(_ENDS[part]), np.flatnonzero(part == 32), np.flatnonzero((part & 0xC0) != 0x80) - 1):
                cut = max(int(text_end), start + int(cuts[-1]) + 1 if len(cuts) else 0)
                if cut > start:
                    break
            stop = cut if cut > start else stop
        yield start, stop
        start = stop


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in keys, and the numbers in their low bits."""
    return keys >> np.uint64(_BITS), (keys & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order; sorting beats numpy's hashing here."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def _rates(scores: np.ndarray) -> np.ndarray:
    """Minus the logarithm of each sentence's chance to be clean; 0 without known words."""
    return np.logaddexp(0, scores + _BASE) - np.logaddexp(0, _BASE)


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each sentence as keys, and the text of each sentence."""
    data, ends = text_bytes(pc.utf8_lower(texts))
    found = _sentences(data, np.concatenate(([0], ends[:-1])))
    text = np.searchsorted(ends, found.starts[:-1], side="right")
    return _distinct(found.hashes << np.uint64(_BITS) | found.sentence.astype(np.uint64)), text


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and toxic ones, each word is."""
    for batch in in_chunks(batches, "text"):
        keys, text_of = _keys(batch.column("text"))
        words, sentence = _split(keys)
        words, text = _split(_distinct(words << np.uint64(_BITS) | text_of[sentence].astype(np.uint64)))
        names, which, counts = np.unique(words, return_inverse=True, return_counts=True)
        toxic = np.bincount(which, weights=batch.column("toxic").to_numpy()[text], minlength=len(names)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts), pa.array(toxic)], names=["word", "n", "toxic"])


def _known(names: np.ndarray):
    """For each text with words among ``names``: their places, and the number of each one's sentence."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            keys, text = _keys(batch.column("text"))
            words, sentence = _split(keys)
            at = np.isin(words, names)
            place, sentence = np.searchsorted(names, words[at]), sentence[at]
            own = text[sentence]
            rows = [(place[own == i], sentence[own == i]) for i in np.unique(own)]
            toxic = batch.column("toxic").take(pa.array(np.unique(own)))
            lists = [pa.array([row[k] for row in rows], type=pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([toxic, *lists], names=["toxic", "words", "sentences"])

    return find


def learn_weights(bags: list[tuple[int, list[int], list[int]]], share: dict[int, float], n_words: int, steps: int = 2000, rate: float = 1.0) -> np.ndarray:
    """Weights of the words by gradient descent on the labels of whole texts.

    ``bags`` has, for each text, whether it is toxic, its words and their sentences; each
    text stands for as many as ``1 / share`` of its label.
    """
    sizes = [len(words) for _, words, _ in bags]
    text = np.repeat(np.arange(len(bags)), sizes)
    word = np.concatenate([words for _, words, _ in bags]).astype(np.int64)
    place = np.stack((text, np.concatenate([sentences for _, _, sentences in bags]).astype(np.int64)), axis=1)
    held, sentence = np.unique(place, axis=0, return_inverse=True)
    text = held[:, 0]
    truth = np.array([toxic == 1 for toxic, _, _ in bags])
    pull = np.where(truth, 1 / share[1], 1 / share[0])
    weight, power = np.zeros(n_words), 1e-6
    for _ in range(steps):
        score = np.bincount(sentence, weights=weight[word], minlength=len(held))
        clean = (1 - _LEAK) * np.exp(-np.bincount(text, weights=_rates(score), minlength=len(bags)))
        # Slope of the loss by a sentence's rate: what it adds to a clean text, or explains in a toxic one.
        slope = (np.where(truth, -clean / (1 - clean), 1.0) * pull)[text] / (1 + np.exp(-score - _BASE))
        step = np.bincount(word, weights=slope[sentence], minlength=n_words)
        # One pace for all words, so that what many texts share learns first.
        power += (step**2).max()
        weight = np.maximum(weight - rate * step / np.sqrt(power), 0)
    return weight


def _scored(model: ToxicityModel):
    """Score of each text, its number of sentences, and the offending ones with their place in code points."""
    hinted = np.zeros(1 << 16, dtype=bool)
    hinted[model.hashes >> np.uint64(48 - _BITS)] = True

    def rates(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = _sentences(data, text_starts)
        near = np.flatnonzero(hinted[found.hashes >> np.uint64(48 - _BITS)])
        # A word counts once in a sentence, as in training.
        keys = _distinct(found.hashes[near] << np.uint64(_BITS) | found.sentence[near].astype(np.uint64))
        hashes, sentence = _split(keys)
        known = np.isin(hashes, model.hashes)
        weights = model.weights[np.searchsorted(model.hashes, hashes[known])]
        return found.starts, _rates(np.bincount(sentence[known], weights=weights, minlength=len(found.starts) - 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(pc.utf8_lower(batch.column("text")))
            begins = np.concatenate(([0], ends[:-1]))
            sums, sentences = np.zeros(len(ends)), np.zeros(len(ends), dtype=np.int64)
            offending: list[list[dict]] = [[] for _ in ends]
            # Code points that earlier pieces hold of the text at the border.
            earlier, at_border = 0, -1
            for start, stop in _pieces(ends, data):
                piece = data[start:stop]
                starts, found = rates(piece, begins[(begins > start) & (begins < stop)] - start)
                text = np.searchsorted(ends, starts[:-1] + start, side="right")
                np.add.at(sums, text, found)
                np.add.at(sentences, text, 1)
                points = np.concatenate(([0], np.cumsum((piece & 0xC0) != 0x80)))
                for i in np.flatnonzero(found > -np.log(1 - OFFENDING)):
                    own = text[i]
                    origin = points[max(begins[own] - start, 0)] - (earlier if own == at_border else 0)
                    offending[own].append({"start": int(points[starts[i]] - origin), "end": int(points[starts[i + 1]] - origin), "score": float(1 - np.exp(-found[i]))})
                last = int(text[-1])
                earlier = (earlier if last == at_border else 0) + int(points[-1] - points[max(begins[last] - start, 0)])
                at_border = last
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            total = np.where(sentences > 0, 1 - (1 - _LEAK) * np.exp(-sums), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), pa.array(sentences), pa.array(offending, type=kind)], names=["doc_id", "score", "n_sentences", "offending"])

    return score


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train on a sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1), up to about ``sample_texts`` with ``sample_chars`` in all.

    A quarter of them are toxic where there are enough; each text then counts for all those
    it was drawn from.  Rows with a null text or label, or with more than ``LONGEST_TEXT``
    characters, are not learnt from.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    usable = docs.select("doc_id", F.length("text").alias("chars")).where(F.col("chars") <= LONGEST_TEXT).join(labels, "doc_id")
    totals = usable.groupBy("toxic").agg(F.count("*"), F.sum("chars")).collect()
    part = {0: 0.75, 1: 0.25}
    share = {toxic: min(1.0, part[toxic] * sample_texts / n, part[toxic] * sample_chars / max(chars, 1)) for toxic, n, chars in totals}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    drawn = usable.where(draw < F.when(F.col("toxic") == 1, share.get(1, 0)).otherwise(share.get(0, 0))).select("doc_id", "toxic")
    folder = run_folder(spark, "toxicity")
    # The sample's size bounds what is broadcast, so no text is shuffled.
    docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text").write.parquet(folder)
    sample = spark.read.parquet(folder)
    n, toxic, chars = sample.agg(F.count("*"), F.sum("toxic"), F.sum(F.length("text"))).first()
    names = np.zeros(0, dtype=np.uint64)
    if toxic and toxic < n:
        # Chernoff's bound on a surplus of toxic texts, against the most words that there can be.
        counts = sample.mapInArrow(_counted, "word long, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        part, usual = F.col("toxic") / F.col("n"), toxic / n
        clean = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - usual))).otherwise(0)
        telling = counts.where((part > usual) & (F.col("n") * (part * F.log(part / usual) + clean) > math.log(chars)))
        names = np.sort(np.array([word for word, in telling.select("word").collect()], dtype=np.int64).view(np.uint64))
    if not len(names):
        return ToxicityModel(names, np.zeros(0))
    weights = learn_weights(sorted(map(tuple, sample.mapInArrow(_known(names), "toxic int, words array<long>, sentences array<long>").collect())), share, len(names))
    return ToxicityModel(names[weights > 0], weights[weights > 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, n_sentences, offending) for every row of ``docs`` (doc_id, text; more columns are ignored).

    ``score`` is the chance that the text is toxic.  ``offending`` lists the sentences that
    are toxic by themselves with a chance of over one half: start and end in code points
    (end exclusive) and that chance.  A null or empty text has score 0 and no sentences.
    """
    columns = "doc_id long, score double, n_sentences long, offending array<struct<start: long, end: long, score: double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scored(model), columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learnt from the ``labels`` of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_toxicity(docs, fit_toxicity_model(docs.where(~held_out()), spark.read.parquet(f"{folder}/labels.parquet")))
    spans = F.array_join(F.transform("offending", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_sentences", spans.alias("offending"))
