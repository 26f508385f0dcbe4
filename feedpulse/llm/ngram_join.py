"""Exact Jaccard self-join of documents on word n-grams, for near-duplicate groups.

Two documents that are similar enough share an n-gram among the rarest few of each. So every document is
filed under its rarest n-grams only, and documents filed together are candidates. Lengths, positions and
a 512-bit digest of each set rule out most of them; the rest is compared in full, once per pair.

Documents with equal sets count as one. In a group of many near copies most pairs say nothing new, so
first only a tree of likely links is verified for each n-gram. Then all remaining pairs between documents
that aren't connected yet are verified, which leaves no link out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.counters import add_up, blocks
from feedpulse.llm.frames import read_documents, small_side, stored, text_slices
from feedpulse.llm.wordhash import hash_words, scramble, window_hashes
from feedpulse.llm.wordpieces import encoder
from feedpulse.session import ship_package

COUNTER_BITS = 24
DIGEST_WORDS = 8
MAX_REMEMBERED = 1_000_000


def ngram_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; a text with fewer than ``width`` words is one n-gram."""
    words, out = hash_words(texts), []
    grams = window_hashes(words.hashes, list(range(width)))
    for a, b in zip(words.edges.tolist(), words.edges[1:].tolist()):
        if b - a >= width:
            own = np.sort(grams[a : b - width + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            out.append(window_hashes(words.hashes[a:b], list(range(b - a))) if b > a else np.zeros(0, np.uint64))
    return out


def _digest(grams: np.ndarray) -> bytes:
    """Parity of the number of n-grams in each of 512 classes: two sets differ in as many n-grams as digests in bits, at least."""
    odd = np.bincount((grams >> np.uint64(32)).astype(np.int64) & 511, minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _facts(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, set key and digest; and each task's counters of n-grams."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("key", pa.int64()), ("digest", pa.binary()), ("block", pa.int32()), ("counts", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # what this worker remembers of an earlier job's words
        table = np.zeros(1 << COUNTER_BITS, np.uint16)  # distinct per document, so hardly ever above the documents of a task
        for batch in text_slices(batches):
            sets = ngram_sets(batch.column(1).to_pylist(), width)
            places = np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)
            np.add.at(table, places.astype(np.int64), np.uint16(1))
            keys = [int(scramble(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            n = len(sets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets]), pa.array(keys, pa.int64()), pa.array([_digest(s) for s in sets], pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)
        rows = blocks(table)
        n = len(rows)
        yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], schema=schema)

    return docs.mapInArrow(describe, "doc_id long, n long, key long, digest binary, block int, counts binary")


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set of ``n`` shares with any set it links with."""
    return -(-n * percent // 100)


def _rarity(counts: np.ndarray) -> np.ndarray:
    """Counts in steps of a quarter of a doubling, one byte each."""
    return np.minimum(4 * np.log2(np.maximum(counts, 1)), 127).astype(np.int8)


def _prefixes(docs: DataFrame, width: int, percent: int, steps: np.ndarray) -> DataFrame:
    """``(gram, key, place)``: each set under its rarest n-grams, as many as a link can't all miss.

    ``steps`` has the :func:`_rarity` of every counter. N-grams that share one look as frequent as all of
    them together, so a corpus of many times ``1 << COUNTER_BITS`` n-grams files more sets together than
    need be. Any order gives the same links.

    Rows are partitioned by n-gram. Copies within a task are filed once, so that large groups of them
    don't crowd a partition.
    """
    levels = docs.sparkSession.sparkContext.broadcast(steps)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed: set[int] = set()
        for batch in text_slices(batches):
            out = []
            if len(filed) > MAX_REMEMBERED:
                filed.clear()
            for s in ngram_sets(batch.column(1).to_pylist(), width):
                own_key = scramble(s).sum(dtype=np.uint64)
                if len(s) and int(own_key) not in filed:
                    filed.add(int(own_key))
                    n = len(s)
                    take = n - int(_least_shared(np.int64(n), percent)) + 1
                    rarity = levels.value[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
                    own = s[np.argsort(rarity << np.uint64(56) | s >> np.uint64(8), kind="stable")[:take]]
                    out.append((own, np.full(take, own_key), np.arange(take)))
            if out:
                gram, key, place = (np.concatenate(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(key.view(np.int64)), pa.array(place, pa.int32())], ["gram", "key", "place"])

    return docs.mapInArrow(rarest, "gram long, key long, place int").repartition("gram").distinct()


def _possible(i: int, others: np.ndarray, n: np.ndarray, place: np.ndarray, digest: np.ndarray, percent: int) -> np.ndarray:
    """Which ``others`` may link with ``i`` by length, position and digest; a link passes at every n-gram it shares."""
    both = n[i] + n[others]
    shared = -(-both * percent // (100 + percent))
    most = np.minimum(place[i], place[others]) + np.minimum(n[i] - place[i], n[others] - place[others])
    fits = (np.minimum(n[i], n[others]) >= shared) & (most >= shared)
    differ = np.bitwise_count(digest[others] ^ digest[i]).sum(axis=1, dtype=np.int64)
    return fits & (both - 2 * shared >= differ)


def _candidates(filed: DataFrame, percent: int, everything: bool) -> DataFrame:
    """Pairs of set keys to verify, from ``filed`` (gram, key, n, place, degree, digest, part).

    Sets of one ``part`` are connected already. With ``everything``, all possible pairs between parts;
    else a tree for each n-gram that reaches every set it can.
    """
    def pairs_of(key: np.ndarray, n: np.ndarray, place: np.ndarray, digest: np.ndarray, part: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, rest = [], np.arange(len(key))
        if everything:
            for i in range(len(key) - 1):
                later = rest[i + 1 :][part[i + 1 :] != part[i]]
                later = later[_possible(i, later, n, place, digest, percent)]
                out.append((np.full(len(later), key[i]), key[later]))
            return out
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                i = reached.pop()
                near = _possible(i, rest, n, place, digest, percent)
                out.append((np.full(near.sum(), key[i]), key[rest[near]]))
                reached += rest[near].tolist()
                rest = rest[~near]
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        root: dict[int, int] = {}  # what the trees of this task connect already

        def top(x: int) -> int:
            while (up := root.get(x, x)) != x:
                root[x] = x = root.get(up, up)
            return x

        def joins(x: int, y: int) -> bool:
            x, y = top(x), top(y)
            root[x] = y
            return x != y

        seen: set[bytes] = set()  # sets under the same n-grams give the same pairs

        def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
            gram, key, n, place, part = (table.column(c).to_numpy() for c in ("gram", "key", "n", "place", "part"))
            n, place = n.astype(np.int64), place.astype(np.int64)
            digest = np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint64).reshape(-1, DIGEST_WORDS)
            cuts, out = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1], True]).tolist(), []
            for a, b in zip(cuts, cuts[1:]):
                members = hashlib.blake2b(key[a:b].tobytes(), digest_size=16).digest()
                if members in seen or (part[a:b] == part[a]).all():
                    continue
                seen.add(members)
                out += pairs_of(key[a:b], n[a:b], place[a:b], digest[a:b], part[a:b])
            if out:
                one, two = (np.concatenate(x) for x in zip(*out))
                if not everything:
                    new = np.array([joins(x, y) for x, y in zip(one.tolist(), two.tolist())], bool)
                    one, two = one[new], two[new]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            gram = table.column("gram").to_numpy()
            last = int(np.searchsorted(gram, gram[-1]))
            kept = table.slice(last)
            if last:
                yield from work(table.slice(0, last))
        if kept is not None:
            yield from work(kept)

    ordered = filed.repartition("gram").sortWithinPartitions("gram", F.desc("degree"), "key")
    return ordered.mapInArrow(search, "a long, b long").distinct()


def _low_bytes(n: int) -> int:
    return 3 if n >= 1 << 14 else 4


def _pack(grams: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, which are enough to tell the n-grams of two documents apart.

    Their low bytes stand as they are. The bits above these are written as one row of bits, in which hash
    ``i`` with the upper part ``h`` sets bit ``h + i``: one or two bits a hash.
    """
    values, n, low = grams >> np.uint64(24), len(grams), _low_bytes(len(grams))
    bits = np.zeros(n + (1 << 40 - 8 * low), np.uint8)
    bits[(values >> np.uint64(8 * low)).astype(np.int64) + np.arange(n)] = 1
    return n.to_bytes(4, "little") + np.packbits(bits).tobytes() + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    low = _low_bytes(n)
    out, end = np.zeros((n, 8), np.uint8), len(data) - low * n
    out[:, :low] = np.frombuffer(data, np.uint8, offset=end).reshape(-1, low)
    upper = np.flatnonzero(np.unpackbits(np.frombuffer(data[4:end], np.uint8))) - np.arange(n)
    return out.view("<u8").ravel() | upper.astype(np.uint64) << np.uint64(8 * low)


def _verified(pairs: DataFrame, docs: DataFrame, first_doc: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(first_doc, "key").select("doc_id", "key")
    texts = docs.join(small_side(stored(wanted, "candidates")), "doc_id").select("key", "text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_pack(s) for s in ngram_sets(batch.column(1).to_pylist(), width)], pa.binary())], ["key", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.r_[_unpack(x.as_py()), _unpack(y.as_py())])
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    sets = stored(texts.mapInArrow(collect, "key long, grams binary"), "ngram-sets")
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("key").alias("b"), F.col("grams").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, linked boolean").where("linked").select("a", "b")


def connected(edges: DataFrame) -> DataFrame:
    """``(key, part)``: the smallest key that each key of ``edges`` (a, b) is connected with.

    Every key points to the smallest one next to it, alternately among all its neighbours and among the
    smaller ones, until each group is a star. That takes a number of rounds that grows with the logarithm
    of a group's size.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "links")
        new = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("key"), F.col("b").alias("part"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    Documents link when their sets of distinct ``width``-word runs (A-Z lower-cased) share at least
    ``percent`` of all they hold; a group is all that links connect, named by its smallest doc_id. A text
    with fewer words is one run. Null and empty texts have none and are groups of their own, as are rows
    with a null doc_id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(_facts(docs, width), "ngram-facts")
    facts = described.where("n IS NOT NULL").select("doc_id", "n", "key", "digest")
    keys = facts.where("key IS NOT NULL AND doc_id IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    filed = _prefixes(docs.where("doc_id IS NOT NULL"), width, percent, add_up(described, 1 << COUNTER_BITS, _rarity))
    shared = filed.withColumn("together", F.count("*").over(Window.partitionBy("gram"))).where("together > 1")
    shared = stored(shared.drop("together"), "shared-ngrams")
    degree = shared.groupBy("key").agg(F.count("*").alias("degree")).join(facts.select("key", "n", "digest").dropDuplicates(["key"]), "key")
    filed = stored(shared.join(degree, "key"), "filed")
    first = stored(_candidates(filed.withColumn("part", F.col("key")), percent, False), "likely-pairs")
    links = stored(_verified(first, docs, keys, width, percent), "verified-links")
    parts = connected(links)
    labelled = filed.join(parts, "key", "left").withColumn("part", F.coalesce("part", "key"))
    rest = stored(_candidates(labelled, percent, True).join(first, ["a", "b"], "left_anti"), "remaining-pairs")
    parts = connected(links.unionByName(_verified(rest, docs, keys, width, percent)))
    whole = facts.join(parts, "key", "left").select("doc_id", "n", F.coalesce("part", "key").alias("part"))
    names = whole.where("part IS NOT NULL").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return whole.join(names, "part", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word runs, nine tenths in common."""
    return near_duplicate_groups(read_documents(spark, data_dir), 3, 90)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    extra = stored(near_duplicate_groups(docs).where("doc_id > component_id").select("doc_id"), "near-duplicates")
    return docs.join(small_side(extra), "doc_id", "left_anti").select(*docs.columns)
