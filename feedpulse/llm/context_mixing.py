"""Language-model scores by logistic mixing of hashed-context bit predictors.

Whole texts are priced bit by bit from all that precedes, earlier words included (see ``text_model``). Beside
that stands their score by plain word frequencies, for comparison.

Vocabularies grow with the corpus, so nothing here holds all of it. Texts are cut into chunks, each with its own
list of words. The lists are dealt out by hash ranges and added up there, and every chunk gets back the counts of
its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, stored, text_slices
from feedpulse.llm.language_ppm import held_out
from feedpulse.llm.text_model import learn_text, plain
from feedpulse.llm.wordhash import hash_words
from feedpulse.session import ship_package

CHUNK_WORDS = 1_000_000

_CHUNK_SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("bits", pa.list_(pa.float64())), ("sizes", pa.list_(pa.int64())), ("edges", pa.list_(pa.int64())), ("tokens", pa.binary()),
    ("bucket", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary()),
])
_CHUNK_DDL = "chunk long, doc_ids array<long>, held_out array<boolean>, bits array<double>, sizes array<long>, edges array<long>, tokens binary, bucket long, hashes binary, counts binary"
_SCORES_DDL = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, bits double, bytes long"


def _chunk_rows(number: int, texts: dict[str, list], parts: list, bucket_bits: int) -> Iterator[dict]:
    """A chunk's texts as numbers in its sorted list of words, and that list cut by hash ranges."""
    sizes = np.concatenate([np.diff(edges) for _, edges in parts])
    words, token = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
    learned = np.repeat(~np.array(texts["held_out"], bool), sizes)
    counts = np.bincount(token[learned], minlength=len(words)).astype("<u4")
    yield {"chunk": number, **texts, "edges": np.cumsum([0, *sizes]), "tokens": token.astype("<u4").tobytes()}
    bucket = (words >> np.uint64(64 - bucket_bits)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(words) else []
    for a, b in zip(cuts, [*cuts[1:], len(words)]):
        yield {"chunk": number, "bucket": int(bucket[a]), "hashes": words[a:b].tobytes(), "counts": counts[a:b].tobytes()}


def _chunks(docs: DataFrame, bucket_bits: int, model: Broadcast) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        texts: dict[str, list] = {"doc_ids": [], "held_out": [], "bits": [], "sizes": []}
        for batch in text_slices(batches):
            raw = batch.column(1).to_pylist()
            found = hash_words(raw)
            parts.append((found.hashes, found.edges))
            read = [plain(t) for t in raw]
            for name, values in zip(texts, (batch.column(0).to_pylist(), batch.column(2).to_pylist(), model.value.code_lengths(read).tolist(), [len(t) + 1 for t in read])):
                texts[name] += values
            size += len(found.hashes)
            if size >= CHUNK_WORDS:
                for row in _chunk_rows(number, texts, parts, bucket_bits):
                    yield pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)
                number, texts, parts, size = number + 1, {name: [] for name in texts}, [], 0
        if parts:
            for row in _chunk_rows(number, texts, parts, bucket_bits):
                yield pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)

    return docs.mapInArrow(cut, _CHUNK_DDL)


def _answer(lists: pa.Table) -> pa.Table:
    """The counts over all chunks for the words that each chunk sent for a hash range; the first row tells the range's totals."""
    sent = [np.frombuffer(h, "<u8") for h in lists.column("hashes").to_pylist()]
    words, place = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.rint(np.bincount(place, np.frombuffer(b"".join(lists.column("counts").to_pylist()), "<u4"), len(words))).astype("<i8")
    own = np.split(place, np.cumsum([len(s) for s in sent])[:-1])
    rest = [0] * (len(sent) - 1)
    return pa.table({"chunk": lists.column("chunk"), "bucket": lists.column("bucket"), "counts": pa.array([counts[p].tobytes() for p in own], pa.binary()), "n_tokens": [int(counts.sum()), *rest], "n_types": [int((counts > 0).sum()), *rest]})


def score_documents(docs: DataFrame) -> DataFrame:
    """Base and model scores of every row of ``docs`` (doc_id, text, held_out).

    Everything is learnt from all rows that aren't held out. Tokens are the words, A-Z lower-cased, and one end for
    each text; a null or empty text has the end alone. ``base_score`` is the log10 probability under add-one word
    frequencies, ``score`` the one under the mixed predictors, which depends on the order of the words.
    ``bits_per_byte`` is the same in bits for each byte of the words, with one blank or end after each. Without
    training rows the predictors know nothing and every bit costs one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    n_docs, n_ends = rows.agg(F.count("*"), F.count_if(~F.col("held_out"))).first()
    model = spark.sparkContext.broadcast(learn_text(rows.where("NOT held_out")))
    chunks = stored(_chunks(rows, max(4, (n_docs // 5_000).bit_length()), model), "word-chunks")
    lists = chunks.where("bucket IS NOT NULL").select("chunk", "bucket", "hashes", "counts")
    answers = stored(lists.groupBy("bucket").applyInArrow(_answer, "chunk long, bucket long, counts binary, n_tokens long, n_types long"), "word-counts")
    n_tokens, n_types = answers.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)) + n_ends, F.coalesce(F.sum("n_types"), F.lit(0)) + int(n_ends > 0)).first()

    def totals(texts: pa.Table, words: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(words.sort_by("bucket").column("counts").to_pylist()), "<i8")
        text = texts.to_pylist()[0]
        token, edges = np.frombuffer(text["tokens"], "<u4"), np.array(text["edges"], np.int64)
        total = lambda x: np.diff(np.r_[x.dtype.type(0), np.cumsum(x[token])][edges])
        return pa.table({
            "doc_id": pa.array(text["doc_ids"], pa.int64()), "held_out": pa.array(text["held_out"], pa.bool_()), "n_tokens": np.diff(edges) + 1, "n_known": total((counts > 0).astype(np.int64)) + int(n_ends > 0),
            "logs": total(np.log10(counts + 1.0)) + np.log10(n_ends + 1), "bits": pa.array(text["bits"], pa.float64()), "bytes": pa.array(text["sizes"], pa.int64())})

    texts = chunks.where("bucket IS NULL").select("chunk", "doc_ids", "held_out", "bits", "sizes", "edges", "tokens")
    found = texts.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "counts").groupBy("chunk")).applyInArrow(totals, _SCORES_DDL)
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * float(np.log10(n_tokens + n_types + 1))).alias("base_score"),
        (F.col("bits") * -float(np.log10(2))).alias("score"), (F.col("bits") / F.col("bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learnt from six sevenths of them."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs.select("doc_id", "text", held_out(7, 2).alias("held_out")))
