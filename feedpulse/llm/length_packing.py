"""Packing of documents into sequences of fixed length, planned on the histogram of lengths.

Best fit runs over counts of equal lengths, not over documents, so the plan's cost depends only on the
sequence length. It says: of the pieces of this length, those ranked a to b go to these sequences at
this offset. Every piece then finds its place by a join on its length and rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, stored, text_slices
from feedpulse.llm.wordpieces import encoder, vocabulary_path
from feedpulse.session import ship_package

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, part_rank long"
PLAN_SCHEMA = "length long, first_rank long, end_rank long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encoded documents (doc_id, text) cut into pieces of at most ``capacity`` ids.

    A document is its ids and ``end_id``; a null text is empty. Only documents above ``capacity`` are
    cut, all pieces but the first being full. ``part_rank`` counts the pieces of the same length that
    the same task made before. An empty table gives no pieces; repeated doc_ids are separate documents.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = encoder(vocabulary_file), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches, 1_000_000):
            rows = []
            for doc_id, own in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist())):
                data = own + end
                n = len(data) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data[4 * a : 4 * b]), part, int(seen[b - a])))
                    seen[b - a] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECE_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: int = 2048) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over ``counts`` of pieces by length.

    Returns ``(length, first_rank, end_rank, sequence_id, offset)``: piece ``first_rank + i`` of that
    length goes to sequence ``sequence_id + i`` at ``offset``. Sequences with the same filling are one
    group, so the work and the plan are bounded by ``capacity`` whatever the counts are.
    """
    plan, room, opened = [], {}, 0  # room: groups (first sequence, number of sequences) by free length
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), None)
            if free is None:
                free, group = capacity, (opened, -(-left // (capacity // length)))
                opened += group[1]
            else:
                group = room[free].pop()
            first, size = group
            while left and free >= length:
                n = min(left, size)
                plan.append((length, rank, rank + n, first, capacity - free))
                rank, left = rank + n, left - n
                if n < size:
                    room.setdefault(free, []).append((first + n, size - n))
                    size = n
                free -= length
            if free:
                room.setdefault(free, []).append((first, size))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place the stored ``pieces`` of :func:`cut_pieces`; adds sequence_id and offset.

    The global rank of a piece within its length is its rank in its part plus the pieces of that length
    in earlier parts, so no task sorts or holds all pieces of one length.
    """
    spark = pieces.sparkSession
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA)
    rank = F.col("part_rank") + F.col("earlier")
    placed = pieces.join(earlier, ["part", "length"]).withColumn("rank", rank).join(F.broadcast(plan.withColumnRenamed("length", "planned")), (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence_id") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary_file: str | None = None) -> DataFrame:
    """Encode, cut and pack ``docs`` into sequences of at most ``capacity`` ids."""
    pieces = cut_pieces(docs, vocabulary_file or vocabulary_path("byte_bpe_50k.json"), capacity)
    return pack(stored(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document of the corpus in training sequences of 2048 ids."""
    return pack_documents(read_documents(spark, data_dir))
