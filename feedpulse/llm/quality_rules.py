"""Document quality by a learned decision list over plain text statistics.

Rules are conjunctions of thresholds, such as ``symbol_share >= 0.08 and word_length < 9.1``. They are
learnt one after another from labelled documents: each rule is grown on two thirds of the documents
that earlier rules leave, pruned on the rest, and kept if it is precise there. The list becomes one
Spark expression, so judging a corpus is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, small_side, stored

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["word_length", "symbol_share", "upper_share", "mark_share", "repeat_share", "dup_line_share"]
CUTS = 24


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and shares that the rules use; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur more than once in the text:
    hashes of the windows are sorted with their positions, so equal ones are neighbours.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    df = docs.withColumns({
        "_words": F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "word_chars": left(SPACE), "n_symbols": left(r"[^#*$%&|<>]+"), "_upper": left(r"\P{Lu}+"), "_marks": left(r"[\p{L}\s]+"),
    })
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("if(size(_words) < 3, array(), transform(slice(_words, 1, size(_words) - 2), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2])))"),
    })
    df = df.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), array(), sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))))"))
    df = df.withColumn("_again", F.expr(
        "sort_array(transform(filter(transform(_sorted, (x, k) -> struct(x.i AS i, "
        "(k > 0 AND _sorted[greatest(k - 1, 0)].h = x.h) OR (k < size(_sorted) - 1 AND _sorted[least(k + 1, size(_sorted) - 1)].h = x.h) AS twice)), x -> x.twice), x -> x.i))"))
    df = df.withColumn("n_repeat_words", F.expr(
        "aggregate(_again, struct(0L AS n, -3 AS last), (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)"))
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    df = df.withColumn("_n_lines", F.size("_lines")).withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "word_chars"), "upper_share": share("_upper", "word_chars"),
        "mark_share": share("_marks", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"), "dup_line_share": share("n_dup_lines", "_n_lines"),
    })
    return df.select(*[c for c in docs.columns if c not in COUNTS + FEATURES], *COUNTS, *FEATURES)


@dataclass(frozen=True)
class Condition:
    """``feature >= cut`` or ``feature < cut``."""

    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.cut if self.above else F.col(self.feature) < self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.cut:.6g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, float]:
    """The condition with the largest information gain for ``bad`` rows, from one count per feature and bin."""
    bins = [F.struct(F.lit(f).alias("f"), sum((F.col(f) >= c).cast("int") for c in cuts[f]).alias("b")) for f in cuts if cuts[f]]
    found = rows.select(F.explode(F.array(*bins)).alias("x"), "bad").groupBy("x.f", "x.b").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    table = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in cuts}
    for r in found:
        table[r["f"]][r["b"]] = [r["bad"], r["n"]]
    best, gain = None, 0.0
    for f, per_bin in table.items():
        all_bad, all_n = (sum(x[i] for x in per_bin) for i in (0, 1))
        low_bad = low_n = 0
        for cut, (bad, n) in zip(cuts[f], per_bin):
            low_bad, low_n = low_bad + bad, low_n + n
            for above, p, t in ((False, low_bad, low_n), (True, all_bad - low_bad, all_n - low_n)):
                if p and t < all_n and (g := p * (math.log2(p / t) - math.log2(all_bad / all_n))) > gain + 1e-9:
                    best, gain = Condition(f, above, cut), g
    return best, gain


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.95, least: int = 3) -> list[Rule]:
    """Rules that find ``bad`` rows (0 or 1) by the ``FEATURES``, most useful first.

    Candidate cuts are quantiles of each feature and the middles between them. A rule must reach ``precision`` and match ``least`` rows
    among the third kept for pruning. Without bad rows, or without rows, the list is empty.
    """
    rows = stored(labelled.select("bad", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")), "labelled-statistics")
    levels = [(i + 1) / (CUTS + 1) for i in range(CUTS)] + [0.98, 0.99, 0.995]
    quantiles = rows.approxQuantile(FEATURES, levels, 0.001)
    between = lambda q: [(a + b) / 2 for a, b in zip(q, q[1:])]
    cuts = {f: sorted({*q, *between(sorted(set(q)))}) for f, q in zip(FEATURES, quantiles)}
    rules: list[Rule] = []
    while any(cuts.values()) and len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            condition, _ = _best_condition(rows.where(~F.col("held") & matches(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
        held = rows.where("held")
        prefixes = [rule[: i + 1] for i in range(len(rule))]
        if not prefixes:
            break
        row = held.agg(*[F.sum(F.when(matches(p), F.col("bad")).otherwise(0)).alias(f"p{i}") for i, p in enumerate(prefixes)], *[F.count_if(matches(p)).alias(f"n{i}") for i, p in enumerate(prefixes)]).first()
        found = [(row[f"p{i}"] or 0, row[f"n{i}"]) for i in range(len(prefixes))]
        good = [(2 * p - n, -i) for i, (p, n) in enumerate(found) if n >= least and p >= precision * n]
        if not good:
            break
        rules.append(prefixes[-max(good)[1]])
        rows = rows.where(~matches(rules[-1]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that matches a row (from 1), or null: one ordered conditional expression."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        out = out.when(matches(rule), F.lit(number))
    return out


def base_failed() -> Column:
    """Texts that are too short, or mostly repeat themselves, need no learned rule."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with base_failed, the ``rule`` that rejects a document, and ``kept``."""
    df = statistics.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    return df.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def labelled_statistics(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of documents with a quality label; repeated labels count once, the lowest quality wins."""
    bad = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") < 1).cast("int").alias("bad"))
    return statistics.select("doc_id", *COUNTS, *FEATURES).where(~base_failed()).join(small_side(bad), "doc_id")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learnt from the labelled ones."""
    statistics = stored(with_statistics(read_documents(spark, data_dir).select("doc_id", "text")).drop("text"), "text-statistics")
    rules = learn_rules(labelled_statistics(statistics, read_documents(spark, data_dir, "labels")))
    return judge(statistics, rules).select("doc_id", *[c for c in COUNTS], "base_failed", "kept", "rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass; columns as they came. Rules are learnt from the labelled ones among them.

    Rows with a null doc_id stay; rows that share a doc_id go together if one of them fails.
    """
    statistics = stored(with_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    rules = learn_rules(labelled_statistics(statistics, labels))
    rejected = stored(judge(statistics, rules).where("NOT kept").select("doc_id").distinct(), "rejected")
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(*docs.columns)
