"""Find benchmark items in documents, with a share of characters edited.

An item with at most k edits somewhere in a document keeps at least one of k + 1
pieces unchanged.  So every item is split into one piece more than its error
budget, all pieces are searched at once, and around each hit the edit distance of
the whole item is computed with Myers' bit-parallel method.

Case and white space do not count: both sides are compared in lower case with
single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.words import in_chunks
from tickstream.session import run_folder

MAX_EDITS = 0.07
BLOCK_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """A text in lower case with single spaces."""
    return " ".join((text or "").lower().split())


class Item:
    """A benchmark item: its text, its error budget and its characters as bit masks."""

    def __init__(self, item_id: int, text: str, max_edits: float):
        self.item_id, self.text, self.budget = item_id, text, int(len(text) * max_edits)
        self.masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Start and text of the budget + 1 pieces."""
        n = self.budget + 1
        for k in range(n):
            start = k * len(self.text) // n
            yield start, self.text[start : (k + 1) * len(self.text) // n]

    def closest(self, window: str) -> int:
        """The smallest edit distance between the item and any part of ``window``."""
        length = len(self.text)
        full, top = (1 << length) - 1, 1 << (length - 1)
        plus, minus, now = full, 0, length
        best = now
        for char in window:
            same = self.masks.get(char, 0)
            across = (((same & plus) + plus) ^ plus) | same | minus
            rises, falls = minus | (full & ~(across | plus)), plus & across
            if rises & top:
                now += 1
            elif falls & top:
                now -= 1
                if now < best:
                    best = now
            rises, falls = (rises << 1) & full, (falls << 1) & full
            down = same | minus
            plus, minus = falls | (full & ~(down | rises)), rises & down
        return best


def searcher(items: list[Item]):
    """An automaton that finds the pieces of all items; each piece names the items and places it comes from."""
    import ahocorasick

    found: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for start, piece in item.pieces():
            found.setdefault(piece, []).append((number, start + len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton


def leaks(text: str, items: list[Item], automaton) -> dict[int, int]:
    """Numbers of the items that ``text`` holds within their budget, with the smallest distance."""
    best: dict[int, int] = {}
    tried: dict[int, int] = {}
    for last, places in automaton.iter(text):
        for number, end in places:
            item = items[number]
            if best.get(number) == 0:
                continue
            start = last + 1 - end
            if start >= 0 and text.startswith(item.text, start):
                best[number] = 0
                continue
            # Hits of one item that lie side by side share a window.
            if tried.get(number) == start:
                continue
            tried[number] = start
            distance = item.closest(text[max(0, start - item.budget) : start + len(item.text) + item.budget])
            if distance <= item.budget:
                best[number] = min(distance, best.get(number, distance))
    return best


def _searched(rows: list[tuple[int, str]], max_edits: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [Item(item_id, text, max_edits) for item_id, text in rows]
        automaton = searcher(items)
        for batch in in_chunks(batches, "text"):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if text:
                    found += [(doc_id, items[n].item_id, d, len(items[n].text)) for n, d in leaks(plain(text), items, automaton).items()]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=["doc_id", "item_id", "distance", "item_chars"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """(doc_id, item_id, distance, item_chars): every benchmark item found in a document, and its smallest edit distance.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; more columns are
    ignored.  ``max_edits`` is the error budget as a share of an item's characters.
    Null and empty texts and items match nothing; each of several equal items is
    reported.  The benchmark is searched in blocks of four million characters, each
    in a pass over all documents, so no task holds more than one block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("length(trim(text)) > 0")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    folder = run_folder(spark, "leaks")
    schema = "doc_id long, item_id long, distance long, item_chars long"
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = sorted((item_id, plain(text)) for item_id, text in part)
        found = texts.mapInArrow(_searched([r for r in rows if r[1]], max_edits), schema) if rows else spark.createDataFrame([], schema)
        if blocks == 1:
            return found
        found.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
