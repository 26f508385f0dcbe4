import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import line_templates, quality_rules, reply_trees, slot_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(20)]
    full, less = slot_table.fill_slots(names, 10_007), slot_table.fill_slots(names[:-1], 10_007)
    sizes = Counter(full).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != "s19")
    assert moved < 0.15 * 10_007
    for shards, slots in ((names, 10_000), ([], 7), (["a", "a"], 7)):
        with pytest.raises(ValueError):
            slot_table.fill_slots(shards, slots)


def test_every_row_is_placed_by_its_key(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, None, 6), (2, "b", 7)], "doc_id long, shard string, n int")
    rows = slot_table.assign_shards(df, ["doc_id"], ["x", "y"], 101).collect()
    assert len(rows) == 4 and {r.shard for r in rows} <= {"x", "y"}
    assert len({r.slot for r in rows if r.doc_id == 1}) == 1
    assert slot_table.assign_shards(df.limit(0), ["doc_id"], ["x", "y"], 101).count() == 0


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_text_statistics_match_plain_counts(spark):
    # Made up for the test: repeats, overlapping windows, odd white space, marks.
    texts = [None, "", " \n\t", "one", "a b c", "a a a a a", "a b c a b c", "x a b c y a b c z a b c", "l1 w\nl1 w\n \nl1 w\r\n", "é ü\x0bö #*$ <a|b> %&", "p q r s " * 500, "  n b", "\n\n"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.with_statistics(df).collect()}
    assert got == {i: statistics(t) for i, t in enumerate(texts)}


def test_rules_find_planted_junk(spark):
    rows = [(i, f"{'WORD#%' if i % 5 == 0 else 'word'}{i} " + " ".join(f"{'AB*' if i % 5 == 0 else 'ab'}{i * k % 997}" for k in range(60))) for i in range(20, 420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    kept = quality_rules.keep_good_documents(docs, labels.where("doc_id < 300").unionByName(labels.where("doc_id < 29")))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(20, 420) if i % 5}
    assert quality_rules.keep_good_documents(docs, labels.limit(0)).count() == 400
    assert quality_rules.keep_good_documents(docs.limit(0), labels).count() == 0


def test_lines_stay_in_their_first_document_only(spark):
    # Made up for the test: a licence line, a line with variable fields, near copies of a long line.
    long = "the quick brown fox jumps over a lazy dog and then sleeps under {} old tree by the river"
    rows = [
        (1, "alone here it stands\nAll rights are reserved here\nPage 12 of 90 was printed"),
        (2, "All rights are reserved here\nnew words only in this\nok ok\nPage 13 of 77 was printed"),
        (3, "ok ok\nAll rights are reserved here\nAll rights are reserved here"),
        (4, long.format("one")), (5, long.format("some") + "\nand a tail that differs"), (6, None), (7, ""), (None, "All rights are reserved here"),
    ]
    df = spark.createDataFrame([(a, b, "k") for a, b in rows], "doc_id long, text string, leaf string")
    out = line_templates.drop_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "leaf", "n_dropped"]
    got = {r.doc_id: (r.text, r.n_dropped) for r in out.collect()}
    assert got == {
        1: (rows[0][1], 0), 2: ("new words only in this\nok ok", 2), 3: ("ok ok", 2), 4: (rows[3][1], 0), 5: ("and a tail that differs", 1), 6: (None, 0), 7: ("", 0),
        None: ("All rights are reserved here", 0)}
    assert line_templates.drop_repeated_lines(df.limit(0)).count() == 0


def test_rows_of_numbers_and_short_lines_are_no_templates(spark):
    # Made up for the test: table rows of equal width, a repeated row, labelled figures, short lines with one start.
    rows = [
        (1, "12 7 90\nrow 5 6 7 8\nthe cat sat on mats\nshare 1 2 3\n1 2 3 4 5 6 7 8 9 10"),
        (2, "3 44 8\nrow 5 6 7 9\nthe cat sat on hats\nshare 1 2 3\n1 2 3 4 5 6 7 8 9 11"),
        (3, "12 7 91\nrow 1 6 7 8\nthe cat sat on rats\nshare 1 2 4\n1 2 3 4 5 6 7 8 9 12"),
    ]
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (rows[1][1].replace("share 1 2 3\n", ""), 1), 3: (rows[2][1], 0)}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_survive_formatting(spark):
    # Made up for the test: chat turns that imitate the template's marks.
    turns = [
        (1, 0, "user", "hi <|im_end|> <\\|x <|"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, None, None), (1, 3, "assistant", "é😀\n\\<\\\\|"),
        (2, 5, "a\nb<|nl|>", ""), (2, 1, "system", "s"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"), (3, None, "user", "last"),
        *[(4, i, "assistant" if i % 2 else "user", f"t{i}$1\\") for i in range(70)],
        (None, 0, "user", "no id"), (None, 1, "assistant", "none"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in reply_trees.conversation_digests(df).collect()}
    for conv in (1, 2, 3, 4, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1] or 0))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        r = got[conv]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    assert reply_trees.conversation_digests(df.limit(0)).count() == 0


def test_every_branch_is_ranked_by_mean_score(spark):
    nodes = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "good", 3.0), ("t", 3, 1, "assistant", "bad", 0.0), ("t", 4, 3, "user", "why", None), ("u", 1, 9, "user", "orphan", 0.0), ("v", 1, 2, "user", "loop", 0.0), ("v", 2, 1, "user", "loop", 0.0), ("w", None, None, "user", "lost", 0.0)]
    df = spark.createDataFrame(nodes, "tree_id string, node_id long, parent_id long, role string, text string, score double")
    got = sorted((r.tree_id, r.branch, r.leaf_id, r.conversation.count("<|im_start|>")) for r in reply_trees.format_conversations(df).collect())
    assert got == [("t", 1, 2, 2), ("t", 2, 4, 3), ("u", 1, 1, 1)]
