"""Repair of broken chat transcripts by their cheapest edit.

A sound transcript is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns may be kept, given another role, deleted or inserted, each at a cost. The cheapest edit of a transcript
is the lightest path through a graph of (turn, what may follow). A path's weight is one integer: its high
digits are the cost, its low digits the letters of the edits from left to right, filled up with zeros. The
least integer is therefore the cheapest edit and, among equally cheap ones, the first in the alphabet.

Spark sorts every transcript within one partition, first its turns' outlines and then its texts. A task reads
the outlines, decides all edits, and applies them to the texts as they pass, so it never holds a transcript.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import ship_package

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BATCH_CHARS = 4_000_000
#: What may follow, by what came last: nothing, a system, a user or an assistant turn. Turns go by their initial.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
LETTERS = [DELETE, INSERT, KEEP, REROLE]
DIGIT_BITS = 3
FAULTS = ["blank", "duplicate", "truncated"]
OUTLINE = ["turn", "initial", "fault"]


def cheapest_edit(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the edit that makes turns with these initials and faults a sound transcript."""
    width = DIGIT_BITS * 3 * (len(initials) + 1)  # two turns at most are inserted at one place
    letters = (1 << width) - 1

    def first(edit: str, rest: int, extra: int = 0) -> int:
        """The weight of ``edit`` and then ``rest``: costs add up, letters move one place down."""
        digit = LETTERS.index(edit) + 1
        return ((rest >> width) + COST[edit] + extra << width) | (digit << width - DIGIT_BITS) | ((rest & letters) >> DIGIT_BITS)

    def with_insertions(weights: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            ways = {last: [first(INSERT, weights[turn]) for turn in follow if turn in ROLES and turn in weights] for last, follow in NEXT.items()}
            weights = {last: min(found) for last in NEXT if (found := ways[last] + [w for w in [weights.get(last)] if w is not None])}
        return weights

    weights = with_insertions({last: 0 for last in COMPLETE})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        extra, before = TRUNCATED_COST if fault == "truncated" else 0, {}
        for last, follow in NEXT.items():
            ways = [first(DELETE, weights[last])]
            if fault not in ("blank", "duplicate"):
                ways += [first(REROLE, weights[turn], extra) for turn in follow if turn in ROLES]
                ways += [first(KEEP, weights[turn], extra) for turn in follow if turn == initial]
            before[last] = min(ways)
        weights = with_insertions(before)
    best = weights[""]
    digits = [(best >> shift) & ((1 << DIGIT_BITS) - 1) for shift in range(width - DIGIT_BITS, -1, -DIGIT_BITS)]
    return best >> width, "".join(LETTERS[d - 1] for d in digits if d)


def _in_two_passes(turns: DataFrame) -> DataFrame:
    """The outlines of each conversation in order, then its texts in order, all in one partition."""
    df = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    df = df.withColumn("place", F.row_number().over(order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate").when(~ended, "truncated")
    df, none = df.withColumn("fault", fault), F.lit(None).cast("string")
    outline = F.struct(F.lit(0).alias("pass"), "turn", F.substring("role", 1, 1).alias("initial"), "fault", none.alias("role"), none.alias("text"))
    full = F.struct(F.lit(1).alias("pass"), "turn", none.alias("initial"), none.alias("fault"), "role", "text")
    return df.select("conv_id", "place", F.explode(F.array(outline, full)).alias("x")).select("conv_id", "place", "x.*").sortWithinPartitions("conv_id", "pass", "place")


def _applied(audit: str, texts: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` for each letter of ``audit``, while the turns pass by."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(texts)
        if edit in (INSERT, REROLE):
            role = next(ROLES[turn] for turn in NEXT[last] if turn in ROLES)
        if edit != DELETE:
            last = role[0]
        yield edit, role, text


def _per_conversation(turns: DataFrame, columns: dict[str, str], rows: Callable[[list[tuple], int, str, Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """conv_id and ``columns`` from the rows that ``rows(outline, cost, audit, edits)`` makes of each conversation."""
    ship_package(turns.sparkSession)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        slices = (b.slice(i, 256).select(["conv_id", "pass", *OUTLINE, "role", "text"]) for b in batches for i in range(0, b.num_rows, 256))
        all_rows = (row for b in slices for row in zip(*(c.to_pylist() for c in b.columns)))
        for conv_id, own in groupby(all_rows, key=lambda r: r[0]):
            passes = groupby(own, key=lambda r: r[1])
            outline = [r[2:5] for r in next(passes)[1]]
            cost, audit = cheapest_edit([x[1] for x in outline], [x[2] for x in outline])
            edits = _applied(audit, (r[5:] for r in next(passes)[1]))
            for row in rows(outline, cost, audit, edits):
                yield conv_id, *row

    def batches_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = next(batches, None)
        if start is None:
            return
        types = {"long": pa.int64(), "string": pa.string()}
        schema = pa.schema([("conv_id", start.schema.field("conv_id").type), *((name, types[t]) for name, t in columns.items())])
        pack = lambda held: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
        held, size = [], 0
        for row in conversations(chain([start], batches)):
            held.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))
            if size > BATCH_CHARS:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    schema = ", ".join(f"{name} {t}" for name, t in {"conv_id": dict(turns.dtypes)["conv_id"], **columns}.items())
    return _in_two_passes(turns).mapInArrow(batches_out, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation in order: conv_id, step, edit, role and text.

    Without the rows whose edit is ``D`` they are the repaired transcript. ``turns`` has conv_id, turn, role
    and text; further columns are ignored, null roles and texts are empty, and a null conv_id is a conversation
    of its own. Turns follow their number, nulls first, and with equal numbers role and text. A role is known by
    its first letter; turns with others must get a role or go. Weights are as long as the transcript, so its
    work grows with the square of its length, which shows from some 10,000 turns on.
    """
    columns = {"step": "long", "edit": "string", "role": "string", "text": "string"}
    return _per_conversation(turns, columns, lambda outline, cost, audit, edits: ((step, *edit) for step, edit in enumerate(edits)))


def _report(outline: list[tuple], cost: int, audit: str, edits: Iterator[tuple]) -> Iterator[tuple]:
    numbers = {turn for turn, _, _ in outline if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(fault == kind for _, _, fault in outline) for kind in FAULTS]
    illegal = sum(a[1] + b[1] not in ("su", "ua", "au") for a, b in pairwise(outline))
    digest, between = hashlib.sha256(), ""
    for edit, role, text in edits:
        if edit != DELETE:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    yield gaps, *faults, illegal, cost, audit, digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` (conv_id) and what its repair costs.

    gaps are turn numbers missing between the first and the last; blank, duplicate and truncated count turns by
    their first fault; illegal counts neighbours that may not follow each other. ``audit`` has the letters of the
    edits and ``repaired_sha256`` the digest of the repaired ``role:text`` lines. A conversation without any turns
    has zeros and the digest of the empty string. Turns are read as in :func:`repair_conversations`.
    """
    empty = {"gaps": 0, **dict.fromkeys(FAULTS, 0), "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = _per_conversation(turns, {name: "string" if isinstance(v, str) else "long" for name, v in empty.items()}, _report)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    both = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return both.select(F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(v)).alias(name) for name, v in empty.items()])
