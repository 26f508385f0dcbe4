"""Token ids of a corpus in grammar-compressed shards that can be read from any position.

Each shard holds whole documents in ascending ``doc_id`` order. Its ids are compressed by recursive
pairing: frequent pairs of neighbouring symbols are replaced by a new symbol, again and again. The
shard stores the pairs behind the new symbols and how many ids each stands for, so any range of ids
is found by a search over the cumulated lengths and expanded on its own.

The files are a Parquet table, one row a shard, so that any store Spark can write to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, run_folder, text_slices
from feedpulse.llm.wordpieces import encoder, vocabulary_path
from feedpulse.session import ship_package

SHARD_SCHEMA = (
    "part int, shard int, vocabulary int, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "pairs binary, expansions binary, symbol_bytes int, symbols binary"
)
SHARD_IDS = 2_000_000
ROUNDS = 4
PAIRS_A_ROUND = 8_000
LEAST_COUNT = 50
_SLOT_BITS = 20


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def compress(ids: np.ndarray, vocabulary: int, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, pairs, expansions)`` of ``ids``.

    A round ranks the pairs by count and replaces the most frequent ones together. Where two replacements
    overlap, or two pairs share a slot of the table that ranks are looked up in, the more frequent pair
    wins. No pair reaches past ``end_id``. ``pairs[k]`` is what symbol ``vocabulary + k`` stands for,
    ``expansions[k]`` its length in ids.
    """
    seq, pairs = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    lengths, closes = np.ones(vocabulary, np.int64), np.zeros(vocabulary, bool)
    closes[end_id] = True
    for _ in range(ROUNDS):
        if len(seq) < 2:
            break
        both = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        both[closes.take(seq[:-1])] = np.iinfo(np.uint64).max
        ordered = np.sort(both)
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts, found = np.diff(np.r_[edges, len(ordered)]), ordered[edges]
        usable = np.flatnonzero((counts >= LEAST_COUNT) & (found != np.iinfo(np.uint64).max))
        chosen = usable[np.lexsort((found[usable], -counts[usable]))][:PAIRS_A_ROUND]
        if not len(chosen):
            break
        values = np.r_[found[chosen], np.iinfo(np.uint64).max]
        ranks = np.full(1 << _SLOT_BITS, len(chosen), np.int16 if PAIRS_A_ROUND < 1 << 15 else np.int32)
        ranks[_slot(values[-2::-1])] = np.arange(len(chosen))[::-1]
        rank = ranks.take(_slot(both))
        np.copyto(rank, len(chosen), where=values.take(rank) != both)
        wins = rank < len(chosen)
        wins[1:] &= rank[1:] < rank[:-1]
        wins[:-1] &= rank[:-1] <= rank[1:]
        hit = np.flatnonzero(wins)
        used = np.flatnonzero(np.bincount(rank[hit], minlength=len(chosen)))
        new = np.searchsorted(used, np.arange(len(chosen)))[rank[hit]]
        left, right = (found[chosen][used] >> np.uint64(32)).astype(np.uint32), found[chosen][used].astype(np.uint32)
        seq[hit] = len(lengths) + new
        kept = np.ones(len(seq), bool)
        kept[hit + 1] = False
        seq = seq[kept]
        pairs = np.r_[pairs, np.c_[left, right]]
        lengths, closes = np.r_[lengths, lengths[left] + lengths[right]], np.r_[closes, closes[right]]
    return seq, pairs, lengths[vocabulary:]


def expand(symbols: np.ndarray, pairs: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids behind ``symbols``."""
    while len(symbols) and symbols.max() >= vocabulary:
        compound = symbols >= vocabulary
        rule = pairs[symbols[compound] - vocabulary]
        at = np.flatnonzero(compound) + np.arange(len(rule))
        symbols = np.repeat(symbols, 1 + compound)
        symbols[at], symbols[at + 1] = rule[:, 0], rule[:, 1]
    return symbols


def expand_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard; only the symbols that cover them are expanded."""
    pairs = np.frombuffer(shard["pairs"], "<u4").reshape(-1, 2)
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}").astype(np.uint32)
    lengths = np.r_[np.ones(shard["vocabulary"], np.int64), np.frombuffer(shard["expansions"], "<i8")]
    ends = np.cumsum(lengths[symbols])
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = ends[first - 1] if first else 0
    return expand(symbols[first:last], pairs, shard["vocabulary"])[start - skipped : stop - skipped]


def _shard(part: int, number: int, docs: list, lengths: list[int], data: bytes, vocabulary: int, end_id: int) -> dict:
    symbols, pairs, expansions = compress(np.frombuffer(data, "<u4"), vocabulary, end_id)
    width = 2 if vocabulary + len(pairs) <= 1 << 16 else 4
    return {
        "part": part, "shard": number, "vocabulary": vocabulary, "n_ids": len(data) // 4, "doc_ids": docs, "doc_lengths": lengths,
        "pairs": pairs.astype("<u4").tobytes(), "expansions": expansions.astype("<i8").tobytes(), "symbol_bytes": width, "symbols": symbols.astype(f"<u{width}").tobytes(),
    }


_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("vocabulary", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("pairs", pa.binary()), ("expansions", pa.binary()), ("symbol_bytes", pa.int32()), ("symbols", pa.binary()),
])


def write_shards(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the shards to ``path``.

    Each document's ids are followed by ``end_id``. A null text is empty, so it leaves one id; a null
    doc_id comes first; repeated doc_ids are separate documents. An empty table writes no shards.
    Documents are dealt out by ranges of doc_id, and a shard closes at ``SHARD_IDS`` ids.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = encoder(vocabulary_file), TaskContext.get().partitionId(), 0
        ids, lengths, data, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_shard(part, number, ids, lengths, b"".join(data), words.vocabulary_size, end_id)], _ARROW)

        for batch in text_slices(batches, 1_000_000):
            for doc_id, own in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist())):
                data += [own, end]
                ids.append(doc_id)
                lengths.append(len(own) // 4 + 1)
                size += lengths[-1]
                if size >= SHARD_IDS:
                    yield close()
                    number += 1
                    ids, lengths, data, size = [], [], [], 0
        if ids:
            yield close()

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """Ids before each shard: sums over the parts, one row each, and running sums within a part."""
    sizes = shards.select("part", "shard", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    return sizes.withColumn("within", within).join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("within")).alias("shard_start"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards at ``path``: its start among all ids, its number of ids and their checksum."""
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                data, lengths = expand_range(shard, 0, shard["n_ids"]).astype("<u4").tobytes(), np.array(shard["doc_lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), (starts + lengths).tolist())]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["part"]] * n, pa.int32()), pa.array([shard["shard"]] * n, pa.int32()), pa.array(shard["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(crc, pa.int64())],
                    ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    rows = shards.mapInArrow(documents, "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(shard_starts(shards), ["part", "shard"]).select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> list[int]:
    """``count`` ids from position ``start`` of the corpus on; reads and expands only what covers them."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    places = shard_starts(shards).join(shards.select("part", "shard", "n_ids"), ["part", "shard"])
    places = places.where((F.col("shard_start") < start + count) & (F.col("shard_start") + F.col("n_ids") > start))
    out: list[int] = []
    for place in places.orderBy("shard_start").collect():
        row = shards.where((F.col("part") == place.part) & (F.col("shard") == place.shard)).first().asDict()
        out += expand_range(row, max(0, start - place.shard_start), min(place.n_ids, start + count - place.shard_start)).tolist()
    return out


def corpus_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into grammar-compressed shards and return the index read back from the files."""
    path = run_folder(spark, "token-shards")
    write_shards(read_documents(spark, data_dir), path, vocabulary_path("word_bpe_49k.json"))
    return read_index(spark, path)
