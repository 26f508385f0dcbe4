"""Removal of lines that recur across documents, found by a tree of line templates.

A line's place in the tree is its number of words (runs without blanks) and its first words. Words with
digits are variable fields if enough fixed words surround them; lines that are mostly numbers, such as rows of
a table, are told apart by their exact words. Each leaf has one general template: the most frequent word at
each position. Long lines that agree with it in most positions are one template with variable fields; other
lines stand for themselves. Of every template that occurs in several documents, only the document with the
smallest id keeps its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, small_side, stored

LEADING_WORDS = 4
LEAST_WORDS = 3
AGREEMENT = 0.8
#: Fixed words that a line needs for its words with digits to be variable, and for each of those.
FIXED_WORDS, FIXED_PER_FIELD = 4, 2
#: Fixed words that two lines must share before other words than those with digits may differ.
SHARED_WORDS = 8


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line: hashes of its words (variable ones alike), its leaf and its exact form."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    words = lambda line: F.array_remove(F.split(line, " "), "")
    lines = lines.withColumn("masked", F.when(F.col("line").rlike("[0-9]"), words(F.regexp_replace("line", "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#"))))
    fixed = F.size(F.array_remove("masked", "#"))
    general = (fixed >= FIXED_WORDS) & (fixed >= FIXED_PER_FIELD * (F.size("masked") - fixed))
    lines = lines.withColumn("words", F.when(general, F.col("masked")).otherwise(words(F.col("line")))).where(F.size("words") >= LEAST_WORDS)
    return lines.select("doc_id", "line_no", "words", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS)).alias("leaf"), F.xxhash64("words").alias("exact"))


def _general_lines(docs: DataFrame, forms: DataFrame) -> DataFrame:
    """``(exact, leaf)`` of the line forms that follow the general template of their leaf."""
    varied = forms.groupBy("leaf").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b")).where("n > 1 AND a < b").select("leaf")
    wanted = stored(forms.join(varied, "leaf", "left_semi").select("exact", F.col("first").alias("doc_id")), "line-forms")
    holders = small_side(wanted.select("doc_id").distinct())
    words = stored(_lines(docs.select("doc_id", "text").join(holders, "doc_id", "left_semi")).join(small_side(wanted), ["exact", "doc_id"], "left_semi").select("exact", "leaf", F.expr("size(filter(words, w -> w != '#' AND NOT w RLIKE '[0-9]'))").alias("fixed"), F.expr("transform(words, w -> xxhash64(w))").alias("words")), "form-words")
    words = words.groupBy("leaf", "exact").agg(F.first("words").alias("words"), F.first("fixed").alias("fixed"))
    counts = words.select("leaf", F.posexplode("words").alias("at", "word")).groupBy("leaf", "at", "word").count()
    usual = counts.groupBy("leaf", "at").agg(F.max(F.struct("count", "word")).alias("top")).select("leaf", "at", "top.word")
    template = usual.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("template"))
    same = F.expr("aggregate(zip_with(words, template, (w, t) -> int(w = t.word)), 0, (n, x) -> n + x)")
    agreeing = words.join(template, "leaf").withColumn("same", same)
    return agreeing.where((F.col("same") >= AGREEMENT * F.size("words")) & (F.col("fixed") - (F.size("words") - F.col("same")) >= SHARED_WORDS)).select("exact", "leaf")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no)`` of lines whose template a document with a smaller id has too."""
    lines = stored(_lines(docs).drop("words"), "lines")
    forms = stored(lines.groupBy("leaf", "exact").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "forms")
    general = _general_lines(docs, forms).withColumn("general", F.lit(True))
    shared = forms.join(general, ["leaf", "exact"], "left").withColumn("template", F.when(F.col("general"), F.col("leaf")).otherwise(F.col("exact"))).withColumn("general", F.coalesce("general", F.lit(False)))
    keeper = shared.groupBy("template", "general").agg(F.min("first").alias("keeper"), F.max("last").alias("end")).where("keeper < end").drop("end")
    keepers = stored(shared.join(keeper, ["template", "general"]).select("leaf", "exact", "keeper"), "keepers")
    return lines.join(small_side(keepers), ["leaf", "exact"]).where("doc_id > keeper").select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that an earlier document has, and the number ``n_dropped`` of them.

    Lines under ``LEAST_WORDS`` words stay: they recur by chance. Order, all other lines and repeats
    within one document are kept. Rows with a null doc_id or text stay as they are; rows that share a
    doc_id count as copies of one document. An ``n_dropped`` column in the input is replaced.
    """
    drops = stored(repeated_lines(docs).groupBy("doc_id").agg(F.array_distinct(F.collect_list("line_no")).alias("_drops")), "line-drops")
    df = docs.drop("n_dropped").join(small_side(drops), "doc_id", "left").withColumn("_lines", F.when(F.col("_drops").isNotNull(), F.split("text", "\n")))
    kept = F.expr("array_join(transform(array_except(sequence(0, size(_lines) - 1), _drops), i -> _lines[i]), '\n')")
    df = df.withColumn("text", F.when(F.col("_drops").isNull(), F.col("text")).otherwise(kept)).withColumn("n_dropped", F.coalesce(F.size("_drops"), F.lit(0)))
    return df.select(*[c for c in docs.columns if c != "n_dropped"], "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus without the lines that recur across documents."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
