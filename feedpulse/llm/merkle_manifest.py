"""Merkle manifest of a dataset: one root digest, and a short proof for every document.

Documents are the leaves of one tree per source; the roots of these trees are the leaves of a last tree.
Three neighbours make a parent. Every node is labelled with the interval of leaf ranks that it covers, so
an ancestor is a node whose interval holds another's, and siblings are what a parent's interval holds
besides the node itself.

A tree is built five levels at a time: 243 neighbours meet in one row, which holds the levels above them.
Joining each such row to the one that contains it attaches the ancestors, from the top down. Thus a third of
all documents in one source is as many small groups, and no proof is shuffled: only digests are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.frames import small_side, stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FAN_OUT, LEVELS = 3, 5
BLOCK = FAN_OUT**LEVELS


def leaf_digest(fields: list[str] = FIELDS) -> Column:
    """SHA-256 of all fields, each with its length in bytes so that no two rows read the same; ``-`` is null."""
    value = lambda name: F.col(name).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value(f)), F.lit(":"), value(f)), F.lit("-")) for f in fields]), 256)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, digest, item) as nodes with their interval ``lo``, ``hi`` and ``n``, the size of their tree.

    Rows are sorted by range over all tasks; what comes before a task's rows is summed from one count per
    task and tree, so no tree is sorted in one task.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.select("tree", "digest", "item", F.spark_partition_id().alias("part"), place.alias("place")), "sorted-leaves")
    runs = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    lo = F.col("place") + F.col("shift")
    return rows.join(small_side(runs, 200_000), ["tree", "part"]).select("tree", lo.alias("lo"), (lo + 1).alias("hi"), "n", "digest", "item")


def _blocks(nodes: DataFrame, span: int) -> DataFrame:
    """Rows of up to 243 neighbours that cover ``span`` leaves together, with the levels above them up to their common top.

    ``levels`` holds the nodes of each level as (lo, hi, digest), the members' own level first.
    """
    item = [c for c in ("item",) if c in nodes.columns]
    df = nodes.groupBy("tree", "n", F.expr(f"lo div {span}").alias("bucket")).agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", *item))).alias("members"))
    df = df.withColumn("level0", F.expr("transform(members, m -> struct(m.lo, m.hi, m.digest))"))
    for i in range(1, LEVELS + 1):
        runs = f"transform(sequence(0, cast((size(level{i - 1}) - 1) div {FAN_OUT} AS int)), k -> slice(level{i - 1}, {FAN_OUT} * k + 1, {FAN_OUT}))"
        parents = f"transform({runs}, c -> struct(c[0].lo AS lo, element_at(c, -1).hi AS hi, sha2(array_join(c.digest, ''), 256) AS digest))"
        many = f"n > {span // BLOCK * FAN_OUT ** (i - 1)}"  # this tree has several nodes on the level below
        df = df.withColumn(f"level{i}", F.expr(f"if({many}, {parents}, slice(level0, 1, 0))"))
    levels = F.filter(F.array(*[f"level{i}" for i in range(LEVELS + 1)]), lambda x: F.size(x) > 0)
    return df.select("tree", "n", "bucket", "members", levels.alias("levels")).withColumn("top", F.expr("element_at(levels, -1)[0]"))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """All levels of all trees as tables of blocks, five levels each, the leaves' first."""
    tables, span = [], BLOCK
    while True:
        tables.append(stored(_blocks(nodes, span), "merkle-blocks"))
        nodes = tables[-1].where(F.col("n") > span).select("tree", "n", "top.*")
        if nodes.isEmpty():
            return tables
        span *= BLOCK


def tops(tables: list[DataFrame]) -> DataFrame:
    """``(tree, digest)``: the root of every tree, which is the top of the one block that covers it all."""
    roots = [t.where(F.col("n") <= BLOCK ** (i + 1)).select("tree", "top.digest") for i, t in enumerate(tables)]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out


def attach(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its ``path``: for each level up to the root, the digests left and right of its ancestor.

    ``above`` has a tree's own path and other columns for all its leaves; they are handed down.
    """
    more = [c for c in above.columns if c not in ("tree", "path")]
    upper = None
    for i in reversed(range(len(tables))):
        span = BLOCK ** (i + 1)
        holder = above.select("tree", F.lit(0).cast("long").alias("bucket"), "path", *more)
        blocks = tables[i].where(F.col("n") <= span).join(holder, ["tree", "bucket"])
        if upper is not None:
            holder = upper.select("tree", F.expr(f"lo div {span}").alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"), "path", *more)
            inside = tables[i].where(F.col("n") > span).join(holder, ["tree", "bucket"]).where("from <= top.lo AND top.hi <= to")
            blocks = blocks.unionByName(inside.drop("from", "to"))
        siblings = (
            "transform(slice(levels, 1, size(levels) - 1), (nodes, i) -> transform(array("
            f"slice(nodes, cast({FAN_OUT} * (p div cast(pow({FAN_OUT}, i + 1) AS int)) + 1 AS int), {FAN_OUT})), family -> struct("
            "array_join(filter(family, x -> x.hi <= m.lo).digest, '') AS left, array_join(filter(family, x -> x.lo >= m.hi).digest, '') AS right))[0])")
        upper = blocks.select("tree", "path", *more, F.explode(F.expr(f"transform(members, (m, p) -> struct(m AS node, {siblings} AS own))")).alias("x"))
        upper = upper.select("tree", "x.node.*", F.concat("x.own", "path").alias("path"), *more)
        if i:
            upper = stored(upper, "merkle-paths")
    return upper


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda digest, p: F.sha2(F.concat(p["left"], digest, p["right"]), 256))


def _manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves`` (tree, digest, item with doc_id)."""
    forest = grow(ranked(leaves, ["item.doc_id", "digest"]))
    subroots = stored(tops(forest), "subroots")
    crown = grow(ranked(subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("item")), ["item.tree"]))
    end = F.array().cast("array<struct<left:string,right:string>>")
    joints = attach(crown, tops(crown).select("tree", end.alias("path"), F.col("digest").alias("root")))
    joints = stored(joints.select("item.tree", "path", F.col("digest").alias("subroot"), "root"), "subroot-paths")
    return attach(forest, joints)


def _leaves(docs: DataFrame) -> DataFrame:
    """``(tree, doc_id, digest)``; a null source has a tree of its own, which comes first."""
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    return docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"))


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root and ``proof``, its siblings (left, right) level by level.

    Leaves stand in the order of doc_id, nulls first, equal ids by digest. Further columns of ``docs`` are
    ignored; no documents give no rows.
    """
    leaves = _leaves(docs).select("tree", "digest", F.struct("doc_id").alias("item"))
    return _manifest(leaves).select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.col("path").alias("proof"))


def verify(docs: DataFrame, current: DataFrame) -> DataFrame:
    """Check a ``current`` copy of the dataset against the manifest of ``docs``.

    Per document of ``docs``: its leaf, subroot and root, ``proof_sha256`` over all its siblings, the
    ``folded_root`` to which the current row with its doc_id leads, and ``verified``. A document that is gone
    has a null folded_root and isn't verified. If several current rows have its doc_id, one that equals it
    counts, else the one with the least digest.
    """
    now = stored(_leaves(current).select("doc_id", F.col("digest").alias("now")), "current-leaves")
    then = _leaves(docs).alias("a")
    same, other = now.distinct().alias("b"), now.groupBy("doc_id").agg(F.min("now").alias("least")).alias("c")
    key = lambda side: F.col("a.doc_id").eqNullSafe(F.col(f"{side}.doc_id"))
    found = then.join(same, key("b") & (F.col("a.digest") == F.col("b.now")), "left").join(other, key("c"), "left")
    leaves = found.select("a.tree", "a.digest", F.struct("a.doc_id", F.coalesce("b.now", "c.least").alias("now")).alias("item"))
    proofs = _manifest(leaves).withColumn("folded_root", fold(F.col("item.now"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")
    return proofs.select(
        "item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
