"""Search for benchmark passages in training documents by spaced seeds.

A seed is a fixed mask over neighbouring words: words under its gaps are ignored, so a passage is found
even where some words were replaced. Seeds of both sides are joined on their hash, and every alignment of
a document with an item that shares a seed is verified by comparing the words one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, small_side, stored, text_slices
from feedpulse.llm.wordhash import hash_words, window_hashes
from feedpulse.session import ship_package

#: Eight words of twelve count in each mask.
MASKS = [[i for i, c in enumerate(mask) if c == "1"] for mask in ("110110110011", "101101011101", "111001101011")]
SPAN = 12
COMPARED = 24
#: Bits of the sieve for each seed of the benchmark, at least.
SIEVE_BITS = 32


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each hash in a field of ``2 ** bits`` bits."""
    return hashes & np.uint64((1 << bits) - 1), hashes >> np.uint64(64 - bits)


def item_words(items: DataFrame) -> DataFrame:
    """``(passage, item_id, words)``: the hashed words of every item and a key of them; null texts and items under SPAN words have none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = hash_words(batch.column(1).to_pylist())
            own = [words.hashes[a:b].tobytes() if b - a >= SPAN else None for a, b in zip(words.edges, words.edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], ["item_id", "words"])

    found = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, "item_id long, words binary")
    return found.where("words IS NOT NULL").distinct().select(F.xxhash64("words").alias("passage"), "item_id", "words")


def passage_seeds(passages: DataFrame) -> DataFrame:
    """``(seed, passage, at)`` for every seed of every passage."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passage, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.concatenate([window_hashes(np.frombuffer(words, np.uint64), mask)[: len(words) // 8 - SPAN + 1] for mask in MASKS])
                at = np.tile(np.arange(len(found) // len(MASKS), dtype=np.int32), len(MASKS))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), passage, np.int64)), pa.array(at)], ["seed", "passage", "at"])

    return passages.select("passage", "words").distinct().mapInArrow(seeds, "seed long, passage long, at int")


def _sieve(seeds: DataFrame) -> tuple[np.ndarray, int]:
    """Two bits for each benchmark seed in a bit field that grows with their number, and the logarithm of its size."""
    known = seeds.select("seed").distinct().toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64)
    bits = max(16, (SIEVE_BITS * len(known)).bit_length())
    field = np.zeros(1 << (bits - 3), np.uint8)
    for place in _places(known, bits):
        np.bitwise_or.at(field, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
    return field, bits


def _overlap(doc: np.ndarray, shift: int, item: np.ndarray) -> tuple[int, int]:
    """Most equal words in a stretch of ``COMPARED`` aligned words (or the whole item), and the stretch's length."""
    n = min(COMPARED, len(item))
    a, b = max(0, -shift), min(len(item), len(doc) - shift)
    if b - a < n:
        return 0, n
    sums = np.cumsum(np.r_[0, doc[a + shift : b + shift] == item[a:b]])
    return int((sums[n:] - sums[:-n]).max()), n


def find_passages(docs: DataFrame, items: DataFrame, least_percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, equal_words, compared_words)`` for documents that hold a passage of an item.

    A passage is a stretch of 24 neighbouring words (all words of a shorter item) of which
    ``least_percent`` are the same in the same places, A-Z in any case. Null and empty texts hold none.
    Documents are first sifted by a bit field of the benchmark's seeds, so only hits are shuffled. Every
    hit is joined on its exact seed; hits with the same document, item and alignment are verified once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    passages = stored(item_words(items), "benchmark-words")
    seeds = stored(passage_seeds(passages), "benchmark-seeds")
    sieve = spark.sparkContext.broadcast(_sieve(seeds))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, bits = sieve.value
        has = lambda place: field[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
        for batch in text_slices(batches):
            words, ids = hash_words(batch.column(1).to_pylist()), batch.column(0)
            for mask in MASKS:
                own = window_hashes(words.hashes, mask)
                first, second = _places(own, bits)
                at = np.flatnonzero(has(first))
                at = at[has(second[at]) == 1]
                doc = np.searchsorted(words.edges, at, "right") - 1
                inside = at + SPAN <= words.edges[doc + 1]
                at, doc = at[inside], doc[inside]
                yield pa.RecordBatch.from_arrays([pa.array(own[at].view(np.int64)), ids.take(pa.array(doc)), pa.array((at - words.edges[doc]).astype(np.int32))], ["seed", "doc_id", "place"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, rows = hash_words(batch.column(1).to_pylist()), []
            for doc_id, a, b, aligned in zip(batch.column(0).to_pylist(), words.edges, words.edges[1:], batch.column(2)):
                rows += [(doc_id, x["item_id"], *_overlap(words.hashes[a:b], x["shift"], np.frombuffer(x["words"], np.uint64))) for x in aligned.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "item_id", "equal_words", "compared_words"])

    found = texts.mapInArrow(hits, "seed long, doc_id long, place int").join(small_side(seeds), "seed")
    aligned = found.select("doc_id", "passage", (F.col("place") - F.col("at")).alias("shift")).distinct().join(small_side(passages, 200_000), "passage")
    aligned = stored(aligned.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("aligned")), "alignments")
    same = F.col("doc_id").eqNullSafe(F.col("_doc"))
    holders = texts.join(small_side(aligned.select("_doc")), same, "left_semi").join(small_side(aligned, 50_000), same)
    checked = holders.select("doc_id", "text", "aligned").mapInArrow(verify, "doc_id long, item_id long, equal_words int, compared_words int")
    return checked.where(F.col("equal_words") * 100 >= F.col("compared_words") * least_percent).groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"), F.max("compared_words").alias("compared_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_passages(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    found = stored(find_passages(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(found), "doc_id", "left_anti").select(*docs.columns)
