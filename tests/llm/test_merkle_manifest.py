import hashlib

import pytest

from feedpulse.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest int, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes, paths):
    """Combine ``nodes`` (digest, members) three at a time; add each member's siblings to ``paths``."""
    while len(nodes) > 1:
        level = []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for k, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
            level.append((digest("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        nodes = level
    return nodes[0]


def plain_manifest(rows):
    """doc_id -> leaf, subroot, root, path; ids are unique here."""
    paths, subroots, out = {r[0]: [] for r in rows}, [], {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        subroots.append(climb([(leaf(r), [r[0]]) for r in own], paths))
    lower = {m: d for d, members in subroots for m in members}
    root, _ = climb(subroots, paths)
    for r in rows:
        out[r[0]] = (leaf(r), lower[r[0]], root, paths[r[0]])
    return out


def fold(node, path):
    for left, right in path:
        node = digest(left + node + right)
    return node


# Made up for the test: trees of 1 to 800 leaves, a null source, null fields, texts with and without breaks.
SIZES = {None: 2, "": 1, "a": 800, "b": 243, "é": 244, "c": 10, "d": 3, "z": 4}


def documents():
    rows, number = [], 0
    for source, n in SIZES.items():
        for _ in range(n):
            number += 1
            rows.append((number * 7919 % 100_003, source, None if number % 5 == 0 else "en", None if number % 7 == 0 else number, [None, "", "é\nx", "long " * 50][number % 4], 1, "p"))
    return rows


def test_manifest_and_check_match_a_plain_tree(spark):
    rows = documents()
    want = plain_manifest(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r.doc_id: r for r in merkle_manifest.dataset_manifest(docs).collect()}
    assert {k: (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for k, r in got.items()} == want
    gone = {rows[0][0], rows[900][0]}
    now = {r[0]: (*r[:4], "other" if r[0] % 3 == 0 else r[4], 2, None) for r in rows if r[0] not in gone}
    checked = merkle_manifest.verify(docs, spark.createDataFrame(list(now.values()), SCHEMA)).collect()
    assert len(checked) == len(rows)
    for r in checked:
        own, subroot, root, path = want[r.doc_id]
        folded = None if r.doc_id in gone else fold(leaf(now[r.doc_id]), path)
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, subroot, root, digest("".join(a + b for a, b in path)))
        assert (r.folded_root, r.verified) == (folded, folded == root)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, 0, "")], [(1, "s", "en", 1, "x", 0, "")] * 3 + [(1, "s", "en", 1, "y", 0, "")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = merkle_manifest.verify(docs, docs).collect()
    assert len(out) == len(rows) and all(r.verified for r in out) and len({r.root for r in out}) == min(1, len(rows))
    if len(rows) == 1:
        assert out[0].root == out[0].leaf and out[0].proof_sha256 == digest("")
