import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import context_mixing, language_ppm, ngram_join, spaced_seeds, text_model
from feedpulse.llm.frames import read_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, width):
    own = words(text)
    return {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()


def groups(texts, width, percent):
    """Brute force over all pairs."""
    sets, root = {i: shingles(t, width) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ordered = sorted(texts)
    for k, i in enumerate(ordered):
        for j in ordered[k + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng = np.random.default_rng(5)
    vocabulary, texts = [f"w{i}" for i in range(400)], {}
    for base in range(12):
        text = [vocabulary[i] for i in rng.integers(0, 400, rng.integers(2, 130))]
        for copy in range(14):
            own = list(text)
            for _ in range(rng.integers(0, 5) if copy else 0):
                own[rng.integers(0, len(own))] = vocabulary[rng.integers(0, 400)]
            texts[len(texts) * 3] = " ".join(own)
    chain = [f"c{i}" for i in range(200)]
    for step in range(8):
        texts[1000 + step] = " ".join(chain[step * 4 : step * 4 + 120])
    texts |= {2000: None, 2001: "", 2002: "a b", 2003: "A\tb", 2004: "a", 2005: "x " * 500, 2006: "x " * 90}
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(df, width, percent).collect()}
    assert got == groups(texts, width, percent)


def test_no_documents_have_no_groups(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicate_groups(df).count() == 0


def test_passages_are_found_despite_replaced_words(spark):
    rng = np.random.default_rng(7)
    draw = lambda n: [f"v{i}" for i in rng.integers(0, 3000, n)]
    items = {i: draw(30) for i in range(6)}
    changed = [w if k % 9 else "other" for k, w in enumerate(items[1])]
    docs = {
        1: " ".join(draw(200)), 2: " ".join(draw(80) + items[0] + draw(80)), 3: " ".join(changed).upper(), 4: " ".join(draw(40) + items[2][:12] + draw(40)), 5: None, 6: "",
        7: " ".join(items[3] + items[4]), 8: " ".join(draw(5000) + items[5]),
    }
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(90, None), (91, "too short"), (0, " ".join(items[0]))], "item_id long, text string")
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id) for r in spaced_seeds.find_passages(df, benchmark).collect()}
    assert got == {(2, 0), (3, 1), (7, 3), (7, 4), (8, 5)}
    assert {r.doc_id for r in spaced_seeds.drop_contaminated(df, benchmark).collect()} == {1, 4, 5, 6}
    assert spaced_seeds.find_passages(df, benchmark.limit(0)).count() == 0
    assert spaced_seeds.find_passages(df.limit(0), benchmark).count() == 0


def test_a_short_item_is_found_next_to_words_of_another(spark):
    short, other = [f"s{i}" for i in range(16)], [f"o{i}" for i in range(20)]
    items = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(other + short[:11]))], "item_id long, text string")
    docs = spark.createDataFrame([(5, " ".join(["before", other[-1], *short, "after"])), (None, " ".join(short))], "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.equal_words) for r in spaced_seeds.find_passages(docs, items).collect()}
    assert got == {(5, 1, 16), (None, 1, 16)}


def test_the_sieve_grows_with_the_benchmark(spark):
    few, many = (spaced_seeds._sieve(spark.range(n).select(F.xxhash64("id").alias("seed")))[0] for n in (1_000, 4_000_000))
    assert np.unpackbits(few).mean() < 0.07 and np.unpackbits(many).mean() < 0.07


def test_code_lengths_are_a_distribution():
    counts = np.zeros(language_ppm.ALPHABET**4)
    rng = np.random.default_rng(2)
    np.add.at(counts, rng.integers(0, len(counts), 5000), rng.integers(1, 50, 5000))
    chances = np.exp2(-language_ppm.code_lengths(counts)).reshape(-1, language_ppm.ALPHABET).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-6)


def test_held_out_languages_are_recognised(spark, sf001):
    got = language_ppm.document_languages(spark, sf001).join(read_documents(spark, sf001).select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(got) > 200 and (got.lang_pred == got.lang).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "12 !? 3", None), (5, "", "en")], "doc_id long, text string, lang string")
    model = language_ppm.learn_languages(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_ppm.identify_languages(docs, model).collect()}
    assert got[1][0] == "en" and got[2][0] == "fr"
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    nothing = language_ppm.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language_ppm.identify_languages(docs, nothing).collect()} == {"und"}


def test_base_scores_match_plain_counts_and_the_model_beats_them(spark, sf001):
    docs = read_documents(spark, sf001).select("doc_id", "text", language_ppm.held_out(7, 2).alias("held_out"))
    texts = [(r.doc_id, words(r.text), r.held_out) for r in docs.collect()]
    counts = Counter(w for _, own, held in texts if not held for w in own)
    counts[None] = sum(not held for *_, held in texts)
    total = sum(counts.values())
    got = {r.doc_id: r for r in context_mixing.score_documents(docs).collect()}
    assert len(got) == len(texts)
    gains = []
    for doc_id, own, held in texts:
        r, tokens = got[doc_id], own + [None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(tokens), sum(counts[t] > 0 for t in tokens), total, held)
        assert abs(r.base_score - base) < 1e-6 * max(1, abs(base))
        if held and r.n_known > 0.9 * r.n_tokens:  # the base gives every unknown word the chance of all of them
            gains.append((r.score - r.base_score) / len(tokens))
    assert len(gains) > 10 and np.mean(gains) > 0.1


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (2, "", False), (3, "x" * 100_000, False), (None, "The the", None)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in context_mixing.score_documents(docs).collect()}
    assert got[1].n_tokens == got[2].n_tokens == 1 and got[None].n_known == 3
    assert all(math.isfinite(r.score) and r.score < 0 for r in got.values())
    assert context_mixing.score_documents(docs.limit(0)).count() == 0
    alone = context_mixing.score_documents(docs.where("held_out")).first()
    assert alone.n_known == 0 and alone.train_tokens == 0


def test_shuffled_words_take_more_bits(spark):
    # Made up for the test: sentences with a fixed order of words.
    rng = np.random.default_rng(3)
    names, verbs, things = (["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(40)] for _ in range(3))
    text = lambda: " ".join(f"{names[i]} {verbs[i]} {things[i]}" for i in rng.integers(0, 40, 60))
    fluent = text()
    rows = [(i, text(), False) for i in range(100)] + [(200, fluent, True), (201, " ".join(rng.permutation(fluent.split())), True)]
    got = {r.doc_id: r for r in context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert 0 < got[200].bits_per_byte < 0.8 * got[201].bits_per_byte


def test_code_lengths_equal_brute_force():
    """Every bit of every digit priced by itself, from dictionaries of what followed each context."""
    train, texts = [b"the cat sat on the mat", b"the cat and 7 hats", "été".encode()] * 5, [b"the hat sat", b"", b"on 7 mats zz"]
    table = np.zeros(text_model.COUNTERS, np.int32)
    text_model.count(table, train)
    rng = np.random.default_rng(8)
    weights = rng.uniform(0.01, 0.05, (text_model.PREDICTORS + 1, text_model.GATES)).astype(np.float32)
    refined = rng.uniform(0.1, 0.9, (64, text_model.CELLS)).astype(np.float32)

    def digits(text):
        """(contexts, state, digit) of a text and its end."""
        whole = text + b"\xff"
        for at, byte in enumerate(whole):
            before = b"\xff" * 4 + whole[:at]
            parts = whole[:at].split(b" ")
            contexts = [before[-2:], before[-4:], parts[-1], (parts[-2] if len(parts) > 1 else b"", parts[-1])]
            own = [int(d) for d in text_model._DIGITS[:, byte]]
            yield contexts, 0, (), own[0]
            if own[0] == 13:
                yield contexts, 1, (13,), own[1]
            if own[0] == 14:
                yield contexts, 2, (14,), own[1]
                yield contexts, 3, (14, own[1]), own[2]

    seen = {}
    for text in train:
        for contexts, _, known, digit in digits(text):
            for k, context in enumerate(contexts):
                seen.setdefault((k, context, known), [0] * 16)[digit] += 1

    def price(text):
        bits = 0.0
        for contexts, state, known, digit in digits(text):
            for i in range(4):
                gate = 8 * (i + 4 * (state > 0))
                mixed = round(256 * float(weights[-1][gate]))
                for k, context in enumerate(contexts):
                    counts = seen.get((k, context, known), [0] * 16)
                    same = [d for d in range(16) if d >> (4 - i) == digit >> (4 - i)]
                    ones, zeros = (sum(counts[d] for d in same if (d >> (3 - i) & 1) == b) for b in (1, 0))
                    vote = max(-127, min(127, round(16 * math.log((ones + 0.4) / (zeros + 0.4)))))
                    mixed += round(16 * float(weights[k][gate + sum(sum(counts) >= n for n in text_model.LEVELS)]) * vote)
                mixed = max(-192, min(192, mixed)) / 16
                cell = int(max(0, min(text_model.CELLS - 1, mixed + text_model.CELLS / 2)))
                one = (1 / (1 + math.exp(-max(-12, min(12, mixed)))) + float(refined[16 * state + ((digit | 16) >> (4 - i))][cell])) / 2
                bits -= math.log2(one if digit >> (3 - i) & 1 else 1 - one)
        return bits

    model = text_model.TextModel(text_model.votes(table), weights, refined)
    assert np.allclose(model.code_lengths(texts), [price(t) for t in texts], rtol=1e-4)


def test_weights_are_learnt_from_every_bit():
    texts = [b"the cat sat on 7 mats", b"", "été".encode() * 300]
    learner = text_model.Learner()
    learner.read(np.zeros(text_model.COUNTERS, np.int8), texts)
    digits = sum(max(1, int(text_model._DIGITS[0, byte]) - 11) for text in texts for byte in text + b"\xff")
    assert learner.hits.sum() == 4 * digits
    assert (learner.seen.sum(axis=1) == 4 * digits).all()


def test_every_byte_has_its_own_digits():
    assert len({tuple(d) for d in text_model._DIGITS.T}) == 256


def test_long_texts_are_priced_whole():
    model = text_model.TextModel(np.zeros(text_model.COUNTERS, np.int8), text_model.first_weights(), np.full((64, text_model.CELLS), 0.5, np.float32))
    long = b"the cat and the hat " * 60_000
    once, twice = model.code_lengths([long, long * 2])
    end = model.code_lengths([b""])[0]
    assert abs((twice - end) / (once - end) - 2) < 1e-3


@pytest.mark.parametrize("n", [0, 1, 300, 20_000])
def test_packed_ngram_sets_read_back(n):
    grams = np.unique(np.random.default_rng(n).integers(0, 2**64, n, np.uint64))
    assert (ngram_join._unpack(ngram_join._pack(grams)) == grams >> np.uint64(24)).all()


def test_bits_cost_what_constants_and_refinement_say():
    """Without votes the price of a text is a plain sum over the bits of its digits, however large the constants."""
    rng = np.random.default_rng(5)
    weights = np.zeros((text_model.PREDICTORS + 1, text_model.GATES), np.float32)
    weights[-1] = rng.normal(0, 0.5, text_model.GATES)
    refined = rng.random((64, text_model.CELLS)).astype(np.float32)
    model = text_model.TextModel(np.zeros(text_model.COUNTERS, np.int8), weights, refined)
    want = 0.0
    for byte in b"to be, 7 \xc3\xa9" + bytes([text_model.END]):
        first, second, third = text_model._DIGITS[:, byte].tolist()
        for state, digit in [(0, first)] + [(1, second)] * (first == 13) + [(2, second), (3, third)] * (first == 14):
            for i in range(4):
                node, bit = digit + 16 >> 4 - i, digit + 16 >> 3 - i & 1
                mixed = np.clip(np.rint(256 * weights[-1, 8 * i + 32 * (state > 0)]), -192, 192) / 16
                one = (1 / (1 + np.exp(-mixed)) + refined[16 * state + node, int(np.clip(mixed + 12, 0, 23))]) / 2
                want -= np.log2(one if bit else 1 - one)
    assert abs(model.code_lengths([b"to be, 7 \xc3\xa9"])[0] - want) < 1e-2
