"""Huffman-coded token files: documents as token ids in doc_id order, in blocks that can be read alone.

A folder of token files holds two Parquet tables.

* ``codebook`` (id, bits): the length of each token id's code.  Codes are
  canonical, so the lengths alone define them: shorter codes first, then smaller
  ids, each code the one before plus one.
* ``blocks``: each row is a block of whole documents that follow each other in
  ascending doc_id order.

| column | meaning |
| --- | --- |
| file, start | number of the file in doc_id order, and the ids in that file before the block |
| doc_ids, n_tokens | the documents of the block and how many ids each has |
| offsets | little-endian 64-bit bit offsets into ``payload`` of every 256th id of each document, from its first one on |
| payload | the codes, first bit highest; each document begins on a byte |

The offsets let a reader start anywhere, and let this one decode thousands of
places side by side with one table look-up per id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.token_ids import default_tokenizer, encoder
from tickstream.llm.words import give_back_memory, in_chunks
from tickstream.session import run_folder

END_ID = 1
MAX_BITS = 18
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 19


class Codebook(NamedTuple):
    """Code and length by token id, and the id and length that any ``bits`` next bits begin with."""

    codes: np.ndarray
    lengths: np.ndarray
    bits: int
    table: np.ndarray


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with these counts, by package merge.

    The limit is raised where it could not tell all symbols apart.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    max_bits = max(max_bits, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels, merged = [], weights
    single = np.ones(n, dtype=bool)
    for _ in range(max_bits - 1):
        levels.append(single)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        rank = np.argsort(both, kind="stable")
        merged, single = both[rank], rank < n
    levels.append(single)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for single in reversed(levels):
        alone = int(single[:take].sum())
        lengths[:alone] += 1
        take = 2 * (take - alone)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


def codebook(ids: np.ndarray, lengths: np.ndarray) -> Codebook:
    """Canonical codes for token ids with the given code lengths."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order], lengths[order]
    bits = int(lengths[-1])
    spans = np.left_shift(1, bits - lengths)
    begins = np.cumsum(spans) - spans
    codes, by_id = np.zeros(int(ids.max()) + 1, dtype=np.uint64), np.zeros(int(ids.max()) + 1, dtype=np.uint64)
    codes[ids], by_id[ids] = begins >> (bits - lengths), lengths
    table = np.zeros(1 << bits, dtype=np.uint64)
    table[: spans.sum()] = np.repeat(ids.astype(np.uint64) << np.uint64(6) | lengths.astype(np.uint64), spans)
    return Codebook(codes, by_id, bits, table)


def pack(book: Codebook, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Payload of documents with ``counts`` ids each, the byte where each ends, and the bit offset of every id."""
    lengths = book.lengths[ids].astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    last = np.cumsum(counts)
    sizes = (ends[last] - ends[last - counts] + 7) // 8
    byte_ends = np.cumsum(sizes)
    at = ends[:-1] + np.repeat((byte_ends - sizes) * 8 - ends[last - counts], counts)
    out = np.zeros(int(byte_ends[-1]) // 4 + 3 if len(counts) else 0, dtype=np.uint64)
    if len(ids):
        word = at >> 5
        bits = book.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        bits = np.bitwise_or.reduceat(bits, first)
        out[word[first]] |= bits >> np.uint64(32)
        out[word[first] + 1] |= bits & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes()[: int(byte_ends[-1]) if len(counts) else 0], byte_ends, at


def unpack(book: Codebook, payload: bytes, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ids of a block's documents, end to end."""
    words = np.frombuffer(payload + bytes(12 - len(payload) % 4), dtype=">u4").astype(np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    lanes = -(-counts // CHECKPOINT)
    within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    todo = np.minimum(np.repeat(counts, lanes) - within * CHECKPOINT, CHECKPOINT)
    write = np.cumsum(todo) - todo
    out = np.empty(int(counts.sum()), dtype="<u4")
    order = np.argsort(-todo, kind="stable")
    todo, write, at = todo[order], write[order], offsets[order].astype(np.int64)
    shift = np.uint64(64 - book.bits)
    for step in range(int(todo[0]) if len(todo) else 0):
        on = int(np.searchsorted(-todo, -step, side="left"))
        at, write = at[:on], write[:on]
        found = book.table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> shift]
        out[write + step] = found >> np.uint64(6)
        at = at + (found & np.uint64(63)).astype(np.int64)
    return out


def _kind(n_ids: int) -> np.dtype:
    """How ids below ``n_ids`` are packed between encoding and coding: in two bytes if they fit."""
    return np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")


def _tokenized(tokenizer: str, end_id: int):
    """Ids of each document, packed as ``_kind`` says; a last row of each task has how often it used each id instead."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        total = np.zeros(max(encode.size, end_id + 1), dtype=np.int64)
        kind = _kind(len(total))
        row = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["doc_id", "ids", "counts"])
        for batch in in_chunks(batches, "text"):
            ids, ends = encode.encode(batch.column("text"))
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            total += np.bincount(ids, minlength=len(total))
            packed, ends = ids.astype(kind).tobytes(), ends * kind.itemsize
            yield row(batch.column("doc_id"), [packed[start:end] for start, end in zip([0, *ends], ends)], [None] * len(ends))
        yield row([None], [None], [total.tobytes()])
        # The worker outlives the task; the next one learns its words again in next to no time.
        encode.forget()
        give_back_memory()

    return tokenize


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(part, dtype=np.int64) for batch in batches for part in batch.column("counts").to_pylist())
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.atleast_1d(total)[ids])], names=["id", "n"])


def _coded(ids: np.ndarray, lengths: np.ndarray, kind: np.dtype):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = codebook(ids, lengths)
        for batch in in_chunks(batches, "ids"):
            rows = batch.column("ids").to_pylist()
            counts = np.array([len(x) // kind.itemsize for x in rows], dtype=np.int64)
            payload, ends, at = pack(book, np.frombuffer(b"".join(rows), dtype=kind), counts)
            starts = np.r_[0, ends[:-1]]
            first = np.cumsum(counts) - counts
            marks = [(at[f : f + n : CHECKPOINT] - s * 8).tobytes() for f, n, s in zip(first, counts, starts)]
            parts = [payload[s:e] for s, e in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(marks, type=pa.binary()), pa.array(parts, type=pa.binary())],
                names=["doc_id", "n", "marks", "payload"],
            )

    return code


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted documents into blocks; each task writes one file."""
    number, start = TaskContext.get().partitionId(), 0
    docs: list[tuple[int, int, bytes, bytes]] = []

    def block() -> pa.RecordBatch:
        sizes = np.array([len(d[3]) for d in docs])
        offsets = [np.frombuffer(d[2], dtype="<i8") + 8 * s for d, s in zip(docs, np.cumsum(sizes) - sizes)]
        row = {
            "file": number, "start": start, "doc_ids": [d[0] for d in docs], "n_tokens": [d[1] for d in docs],
            "offsets": np.concatenate(offsets).astype("<i8").tobytes(), "payload": b"".join(d[3] for d in docs),
        }
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

    size = 0
    for batch in batches:
        for doc in zip(*(c.to_pylist() for c in batch.columns)):
            docs.append(doc)
            size += doc[1]
            if size >= BLOCK_TOKENS:
                yield block()
                start, docs, size = start + size, [], 0
    if docs:
        yield block()


_BLOCK_ARROW = pa.schema(
    [("file", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.binary()), ("payload", pa.binary())]
)
_BLOCK_SCHEMA = "file int, start long, doc_ids array<long>, n_tokens array<long>, offsets binary, payload binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text; more columns are ignored) into token files in a new ``folder``.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or default_tokenizer()
    scratch = run_folder(spark, "token-files")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInArrow(_tokenized(tokenizer, end_id), "doc_id long, ids binary, counts binary").write.option("compression", "zstd").parquet(f"{scratch}/ids")
    written = spark.read.parquet(f"{scratch}/ids")
    # One row for each id of the vocabulary at most.
    counts = written.select("counts").where("counts IS NOT NULL").mapInArrow(_summed, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    symbols = counts["id"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts["n"].to_numpy(dtype=np.int64))
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id long, bits long").coalesce(1).write.parquet(f"{folder}/codebook")
    if len(symbols):
        code = _coded(symbols, lengths, _kind(max(encoder(tokenizer).size, end_id + 1)))
        # Ordered before they are coded: to find the borders, Spark reads all rows once more.
        ordered = written.where("counts IS NULL").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        blocks = ordered.mapInArrow(lambda batches: _blocks(code(batches)), _BLOCK_SCHEMA)
    else:
        blocks = spark.createDataFrame([], _BLOCK_SCHEMA)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")


def _decoded(ids: np.ndarray, lengths: np.ndarray, with_ids: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = codebook(ids, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], dtype=np.int64)
                data = unpack(book, row["payload"], counts, np.frombuffer(row["offsets"], dtype="<i8")).tobytes()
                ends = np.cumsum(counts) * 4
                parts = [data[s:e] for s, e in zip(ends - counts * 4, ends)]
                columns = [
                    pa.array([row["file"]] * len(counts), type=pa.int32()), pa.array(row["doc_ids"], type=pa.int64()),
                    pa.array(row["start"] + ends // 4 - counts), pa.array(counts), pa.array([zlib.crc32(p) for p in parts], type=pa.int64()),
                ]
                names = ["file", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(parts, type=pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return decode


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder of token files: doc_id, start, n_tokens, ids_crc32 and, if wanted, the ids.

    ``start`` is the number of ids of all documents before it, ``ids`` are packed
    little-endian unsigned 32-bit integers and ``ids_crc32`` is their checksum.
    """
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    sizes = blocks.select("file", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("file").agg(F.sum("n").alias("n"))
    # One row for each file, so the running total stays small.
    before, total = [], 0
    for file, n in sizes.orderBy("file").collect():
        before.append((file, total))
        total += n
    before = spark.createDataFrame(before, "file int, before long")
    ids = ", ids binary" if with_ids else ""
    schema = f"file int, doc_id long, start long, n_tokens long, ids_crc32 long{ids}"
    rows = blocks.mapInArrow(_decoded(book["id"].to_numpy(), book["bits"].to_numpy(), with_ids), schema) if len(book) else spark.createDataFrame([], schema)
    return rows.join(F.broadcast(before), "file").withColumn("start", F.col("start") + F.col("before")).drop("file", "before")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files and return what they hold of each document."""
    target = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target)
    return read_token_files(spark, target, with_ids=False)
