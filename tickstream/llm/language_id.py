"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed subwords (two to four
bytes of one word, with its edges), and a linear layer with softmax turns the
average into language probabilities.  Both are trained together by stochastic
gradient descent on lines of labelled documents.  After training, embedding and
linear layer fold into one small table of scores for each subword, so a whole text
of any length costs one look-up per byte and size.

The softmax always picks one of the languages learnt, however foreign the text.  So the
model also knows how frequent each subword is in each language, and a text whose subwords
are rarer on average than in any text held back from training is rejected.  That fifth of
the labelled sample also sets the temperature of the softmax.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import in_chunks, text_bytes

SAMPLE_TEXTS = 4000
UNKNOWN = "und"
#: How much rarer subwords may be than in the strangest text held back, as a logarithm.
MARGIN = 0.3
LONGEST_STEP = 50.0
_BITS = 14
_SIZES = (2, 3, 4)
_FOLDED = np.full(256, 32, dtype=np.uint32)
_FOLDED[128:] = np.arange(128, 256)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)


class LanguageModel(NamedTuple):
    """Languages, what each subword adds to a text (a last row of zeros is for none), offsets, and the rejection limit.

    A row of the table has the subword's score for each language, the logarithm of its
    frequency there, and a one to count it.
    """

    langs: list[str]
    table: np.ndarray
    bias: np.ndarray
    reject_below: float


def _subwords(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """End of each text in bytes, and for each size the subword that begins at each byte, or 2 ** 14 if none does."""
    data, ends = text_bytes(texts)
    letters = _FOLDED[data]
    space = letters == 32
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    out = []
    for size in _SIZES:
        n = max(len(data) - size + 1, 0)
        found = np.zeros(n, dtype=np.uint32)
        inside = left[:n] >= size
        for k in range(size):
            found = found * np.uint32(0x01000193) + letters[k : n + k]
            if 0 < k < size - 1:
                inside &= ~space[k : n + k]
        inside &= ~(space[:n] & space[size - 1 : n + size - 1])
        found = ((found ^ (found >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        out.append(np.concatenate((np.where(inside, found, 1 << _BITS), np.full(len(data) - n, 1 << _BITS, dtype=np.int64))))
    return ends, out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _logits(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each text by language, and the mean log frequency of its subwords in each; NaN for a text without any subword."""
    ends, found = _subwords(texts)
    sizes = np.diff(ends, prepend=0)
    sums = np.zeros((len(ends), model.table.shape[1]))
    full = np.flatnonzero(sizes)
    for ids in found:
        if len(full):
            sums[full] += np.add.reduceat(model.table[ids], (ends - sizes)[full], axis=0)
    with np.errstate(invalid="ignore", divide="ignore"):
        scores, usual = np.split(sums[:, :-1] / sums[:, -1:], 2, axis=1)
    return scores + model.bias, usual


def _frequencies(lines: list[tuple[str, int]], n_langs: int) -> np.ndarray:
    """Logarithm of each subword's share in each language."""
    counts = np.full((n_langs, 1 << _BITS), 0.5)
    for lang in range(n_langs):
        own = [line for line, k in lines if k == lang]
        for start in range(0, len(own), 1000):
            for ids in _subwords(pa.array(own[start : start + 1000]))[1]:
                counts[lang] += np.bincount(ids, minlength=(1 << _BITS) + 1)[:-1]
    return np.log(counts / counts.sum(axis=1, keepdims=True)).T


def train(texts: list[str], langs: list[str], dims: int = 16, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> LanguageModel | None:
    """Learn to tell ``langs`` apart; None if there is no text with letters."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    held = rng.random(len(texts)) < 0.2
    if held.all() or not held.any():
        held[:] = False
    lines = [(line, names.index(lang)) for text, lang, h in zip(texts, langs, held) if not h for line in text.split("\n") if any(map(str.isalpha, line))]
    if not lines:
        return None
    n, buckets = len(names), 1 << _BITS
    embed = rng.normal(0, 0.1, (buckets, dims)).astype(np.float32)
    linear, bias = np.zeros((dims, n), dtype=np.float32), np.zeros(n, dtype=np.float32)
    steps = max(epochs * -(-len(lines) // 64), 400)
    for step in range(steps):
        pick = rng.integers(0, len(lines), 64)
        ends, found = _subwords(pa.array([lines[i][0] for i in pick]))
        row = np.repeat(np.arange(64), np.diff(ends, prepend=0)) * (buckets + 1)
        counts = np.bincount(np.concatenate([row + ids for ids in found]), minlength=64 * (buckets + 1)).reshape(64, -1)[:, :-1]
        x = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
        hidden = x @ embed
        error = _softmax(hidden @ linear + bias)
        error[np.arange(64), [lines[i][1] for i in pick]] -= 1
        now = rate * (1 - step / steps)
        back = error @ linear.T
        linear -= now * hidden.T @ error / 8
        bias -= now * error.mean(axis=0)
        # A bounded step: with one language in most lines the error can build up otherwise.
        step_embed = 64 * x.T @ back
        embed -= now * step_embed * min(1.0, LONGEST_STEP / max(float(np.linalg.norm(step_embed)), 1e-9))
    table = np.zeros((buckets + 1, 2 * n + 1), dtype=np.float32)
    table[:-1] = np.hstack((embed @ linear, _frequencies(lines, n), np.ones((buckets, 1))))
    model = LanguageModel(names, table, bias, -np.inf)

    check = [(t, names.index(lang)) for t, lang, h in zip(texts, langs, held) if h and any(map(str.isalpha, t))]
    if not check:
        return model
    held_texts = pa.RecordBatch.from_arrays([pa.array([t for t, _ in check])], names=["text"])
    parts = [_logits(model, part.column("text")) for part in in_chunks(iter([held_texts]), "text", 1 << 17)]
    logits, usual = (np.concatenate(x) for x in zip(*parts))
    truth = np.array([k for _, k in check])
    usable = np.isfinite(logits).all(axis=1)
    if not usable.any():
        return model
    logits, usual, truth = logits[usable], usual[usable], truth[usable]
    loss = {t: -np.log(_softmax(logits * t)[np.arange(len(truth)), truth] + 1e-9).mean() for t in 2.0 ** np.arange(-3, 6)}
    best = min(loss, key=loss.get)
    table[:, :n] *= best
    return LanguageModel(names, table, bias * best, float(usual.max(axis=1).min()) - MARGIN)


def _predicted(model: LanguageModel | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", 1 << 20):
            texts = batch.column("text")
            langs, scores, familiar = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            if model:
                logits, usual = _logits(model, texts)
                chances, familiar = _softmax(np.nan_to_num(logits)), ~(usual.max(axis=1) < model.reject_below)
                best, scores = chances.argmax(axis=1), chances.max(axis=1)
                data, ends = text_bytes(texts)
                plain = np.concatenate(([0], np.cumsum((_FOLDED[data] != 32) & (data < 128))))[np.concatenate(([0], ends))]
                for i, has_plain in enumerate(np.diff(plain)):
                    if has_plain or any(map(str.isalpha, texts[i].as_py() or "")):
                        langs[i] = model.langs[best[i]]
                    else:
                        scores[i] = 0
            accepted = pa.array([lang != UNKNOWN and bool(known) for lang, known in zip(langs, familiar)], type=pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs), pa.array(scores), accepted], names=["doc_id", "lang_pred", "score", "accepted"])

    return predict


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_language_model(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Train on at most ``sample_texts`` whole texts of the labelled documents (doc_id, text, lang) that are not held out.

    The sample has equally many texts of each language where there are enough.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    counts = {lang: n for lang, n in usable.groupBy("lang").count().orderBy("lang").limit(sample_texts).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / len(counts) / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = sorted(map(tuple, usable.where(draw < share[F.col("lang")]).select("lang", "text").limit(2 * sample_texts).collect()))
    return train([text for _, text in sample], [lang for lang, _ in sample])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every document of ``docs`` (doc_id, text; more columns are ignored).

    ``lang_pred`` is ``und`` with score 0 for a null text, a text without letters,
    or without a model.  ``accepted`` is false there and for texts unlike any of the
    languages learnt.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_predicted(model), "doc_id long, lang_pred string, score double, accepted boolean")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is identified; the others go."""
    accepted = identify_languages(docs, fit_language_model(docs)).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi").select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table, learnt from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, fit_language_model(docs)).withColumn("held_out", held_out()).select("doc_id", "held_out", "lang_pred", "score", "accepted")
