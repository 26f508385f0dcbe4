import corpus_pipeline
from feedpulse.llm.frames import read_documents


def test_every_stage_works_on_what_the_last_one_kept(spark, sf0001, scratch):
    docs = read_documents(spark, sf0001)
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert docs.columns == columns
            assert left / 2 < docs.count() <= left
            left = docs.count()
    assert docs.select("doc_id").distinct().count() == left


def test_near_copies_leave_no_fragments(spark):
    # Made up for the test: three long lines, a near copy with one new line, and texts that share one line.
    words = lambda start, n: " ".join(f"{start}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))
    shared = [words(s, 30) for s in ("one", "two", "three")]
    texts = {1: "\n".join(shared), 2: "\n".join([*shared, words("new", 12)]), 3: "\n".join([shared[0], words("own", 60)]), 4: f"{words('short', 40)}\n{shared[1]}", 5: None, 6: "", 7: "\n".join(shared)}
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.lines(spark, docs, "").collect()}
    assert set(got) == {1, 3, 4, 5, 6}
    assert got[1].text == texts[1] and got[3].text == words("own", 60) and got[4].text == words("short", 40)
    assert got[3].n_chars == len(got[3].text)
