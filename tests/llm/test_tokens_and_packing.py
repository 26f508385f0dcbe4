import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedpulse.llm import grammar_shards, length_packing
from feedpulse.llm.wordpieces import WordEncoder, vocabulary_path

#: Made up for the test: odd white space, marks, special tokens' strings, other scripts, long runs.
TEXTS = [
    None, "", " ", "\n\n  \t x", "One two  three\n\nfour\t five", "It's  the <|endoftext|> end<|startoftext|>.", "Ünï côdé ß İ ǅ 東京都 😀👍🏽", "a b c\x1cd \x1d e",
    "word " * 3000, "ab" * 4000, "1234 56.78 don't WON'T can't", "é ́x", "x \n y\n z ", "tail  ", "don ' t 's", "repeat me " * 40, "repeat me " * 40,
]


def ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(values: list[int]) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_in_running_text(name):
    encoder = WordEncoder(vocabulary_path(name))
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(TEXTS)] == [ids(name, t) for t in TEXTS]


def test_known_words_are_looked_up_together():
    """Words met before need no look at the memory of single words, nor do marks behind them or accents."""
    name = "word_bpe_49k.json"
    encoder = WordEncoder(vocabulary_path(name))
    texts = ["Plain words, then\tmore WORDS. (And) don't 12.5", "Ünïted wörds; für ß, “quoted”.", "", "words"]
    first = encoder.encode(texts)
    encoder._words = None
    assert encoder._encode_hashed(texts) == first
    assert [np.frombuffer(b, "<u4").tolist() for b in first] == [ids(name, t) for t in texts]


def test_capitals_with_accents_of_their_own_encode_as_in_running_text():
    name = "word_bpe_49k.json"
    texts = ["J\u030cx H\u0331 T\u0308 e\u0301", "j\u030cx h\u0331 t\u0308"]
    assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(vocabulary_path(name)).encode(texts)] == [ids(name, t) for t in texts]


def test_compression_round_trip_and_ranges():
    rng = np.random.default_rng(1)
    words = [rng.integers(5, 60, 6) for _ in range(20)]
    values = np.concatenate([words[i] for i in rng.integers(0, 20, 3000)] + [np.full(500, 9), np.array([2])]).astype(np.uint32)
    symbols, pairs, lengths = grammar_shards.compress(values, 100, 2)
    assert len(symbols) < len(values) / 3
    assert (grammar_shards.expand(symbols, pairs, 100) == values).all()
    shard = {"pairs": pairs.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(), "symbol_bytes": 4, "vocabulary": 100, "expansions": lengths.astype("<i8").tobytes()}
    for a, b in [(0, 1), (5, 5), (17, 1234), (len(values) - 3, len(values)), (0, len(values))]:
        assert (grammar_shards.expand_range(shard, a, b) == values[a:b]).all()


def test_shards_hold_all_documents_in_order(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "shards")
    grammar_shards.write_shards(documents(spark).repartition(3), path, vocabulary_path("word_bpe_49k.json"))
    got = sorted(tuple(r) for r in grammar_shards.read_index(spark, path).collect())
    want, start, everything = [], 0, []
    for i, text in enumerate(TEXTS):
        own = ids("word_bpe_49k.json", text) + [2]
        want.append((i * 7, start, len(own), checksum(own)))
        start, everything = start + len(own), everything + own
    assert got == want
    assert grammar_shards.read_ids(spark, path, 100, 900) == everything[100:1000]


def test_no_documents_give_no_shards_and_no_pieces(spark, scratch):
    path = os.path.join(scratch, "shards")
    grammar_shards.write_shards(documents(spark, []), path, vocabulary_path("word_bpe_49k.json"))
    assert grammar_shards.read_index(spark, path).count() == 0
    assert length_packing.pack_documents(documents(spark, [])).count() == 0


def test_pieces_fill_sequences_without_gaps(spark):
    rows = length_packing.pack_documents(documents(spark), 64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        own, at = ids("byte_bpe_50k.json", text) + [0], 0
        pieces = sorted(by_doc[i * 7], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert len(own) > 64 or len(pieces) == 1
        assert all(p.length == 64 for p in pieces[1:])
        for p in pieces:
            assert (p.start, p.ids_crc32) == (at, checksum(own[at : at + p.length]))
            at += p.length
        assert at == len(own)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= sum(r.length for r in rows) / 64 * 1.05 + 1


def test_plan_places_every_rank_once():
    rng = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(range(1, 129), rng.integers(0, 5000, 128) // np.arange(1, 129)) if c}
    seen, filled = dict.fromkeys(counts, 0), {}
    for length, first, end, sequence, offset in length_packing.plan_sequences(counts, 128):
        assert first == seen[length] or first < end
        seen[length] += end - first
        for i in range(end - first):
            filled.setdefault(sequence + i, []).append((offset, length))
    assert seen == counts
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(filled) <= sum(n * c for n, c in counts.items()) / 128 * 1.01 + 1
