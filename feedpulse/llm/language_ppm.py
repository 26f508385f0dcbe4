"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts up to three bytes long. A byte unseen in a context costs an
escape and is predicted by the next shorter one, without the bytes the longer context would have given.
The language whose frozen statistics give the text the shortest code wins. As the statistics are frozen,
all code lengths are worked out once, and scoring a text is a table lookup per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, text_slices
from feedpulse.llm.wordhash import FOLD
from feedpulse.session import ship_package

ORDER = 3
_LETTER = re.compile(r"[^\W\d_]")
#: Bytes with a symbol of their own, in this order from 1 on: blank, letters, and the UTF-8 bytes of accented Latin letters and of other scripts' first bytes in steps of four. All others are symbol 0.
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[32] = 1
_SYMBOLS[97:123] = np.arange(2, 28)
_SYMBOLS[0x80:0xC0] = 28 + np.arange(64) // 8
_SYMBOLS[0xC0:] = 36 + np.arange(64) // 16
ALPHABET = 40


def _grams(text: str) -> np.ndarray:
    """The number of each byte with its three predecessors; the text is preceded by blanks."""
    symbols = _SYMBOLS[np.frombuffer(b"   " + text.encode().translate(FOLD), np.uint8)]
    return ((symbols[:-3] * ALPHABET + symbols[1:-2]) * ALPHABET + symbols[2:-1]) * ALPHABET + symbols[3:]


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each context, from ``counts`` of all runs of four symbols.

    The escape takes as much as the context has different symbols (method C); symbols that the longer
    context offers are excluded from the shorter one, so that probabilities add up to 1.
    """
    full = counts.reshape((ALPHABET,) * (ORDER + 1)).astype(np.float64)
    chance = np.full(ALPHABET, 1 / ALPHABET)
    for order in range(ORDER + 1):
        c = full.sum(axis=tuple(range(ORDER - order)))
        seen, n = c > 0, c.sum(axis=-1, keepdims=True)
        kinds = seen.sum(axis=-1, keepdims=True)
        lower = np.broadcast_to(chance, c.shape)
        rest = 1 - (lower * seen).sum(axis=-1, keepdims=True)
        escape = np.where(kinds == ALPHABET, 0, kinds / np.maximum(n + kinds, 1))
        unseen = np.where(n > 0, escape / np.maximum(rest, 1e-12), 1) * lower
        chance = np.where(seen, c / np.maximum(n + np.where(kinds == ALPHABET, 0, kinds), 1), unseen)
    return -np.log2(np.maximum(chance, 1e-12)).ravel()


@dataclass
class LanguageModel:
    """``bits[gram, language]`` for ``languages``."""

    languages: list[str]
    bits: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ``und`` and 0 without letters."""
        if not self.languages or not _LETTER.search(text or ""):
            return "und", 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(text), 500_000):
            total += self.bits[_grams(text[at : at + 500_000])].sum(axis=0, dtype=np.float64)
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())


def learn_languages(labelled: DataFrame, texts_a_language: int = 2_000) -> LanguageModel:
    """Statistics of ``labelled`` (doc_id, text, lang), null texts and languages left out.

    About ``texts_a_language`` whole texts of each language are used, chosen by a hash of doc_id: that is
    plenty for contexts of three bytes, and it gives rare languages the same weight. The model takes
    10 MB for each language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    shares = {r["lang"]: min(1.0, texts_a_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], np.zeros((ALPHABET ** (ORDER + 1), 0), np.float32))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            by_language: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(_grams(text))
            for lang, grams in by_language.items():
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counts = chosen.select("text", "lang").mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    languages, columns = sorted(shares), []
    names, grams, n = np.array(found.column("lang").to_pylist()), found.column("gram").to_numpy(), found.column("n").to_numpy()
    for lang in languages:
        own = names == lang
        columns.append(code_lengths(np.bincount(grams[own], n[own], ALPHABET ** (ORDER + 1))).astype(np.float32))
    return LanguageModel(languages, np.stack(columns, axis=1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its whole text alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model learnt from two thirds of the labelled ones."""
    docs = read_documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out(3, 1)))
    return identify_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
