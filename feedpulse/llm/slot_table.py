"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size is a prime. The
shards take turns, each claiming its next free slot, until the table is full, so shards get equal
parts and adding or removing one moves few slots. A row's slot is a hash of its key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard that owns each slot. ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or not _is_prime(slots) or slots < len(shards):
        raise ValueError("needs distinct shards and a prime number of slots, no fewer than shards")
    names = sorted(shards)
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner: list[str | None] = [None] * slots
    for claim in range(slots):
        i = claim % len(names)
        while owner[place[i]] is not None:
            place[i] = (place[i] + step[i]) % slots
        owner[place[i]] = names[i]
    return owner


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the ``slot`` of its keys and the ``shard`` that owns it; columns of these names are replaced.

    Rows with equal keys share a shard, so keys should be fine-grained: a document id, not a source. A
    null key has a slot like any other value. The table has ``slots`` rows whatever the data's size,
    which makes it safe to broadcast.
    """
    table = df.sparkSession.createDataFrame(list(enumerate(fill_slots(shards, slots))), "slot int, shard string")
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their place among 256 training shards."""
    return assign_shards(read_documents(spark, data_dir), ["doc_id"], [f"shard-{i:04d}" for i in range(256)])
