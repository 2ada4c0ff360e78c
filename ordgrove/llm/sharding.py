"""Assign keys to shards through a permutation-filled lookup table.

Every shard ranks all slots of a prime-sized table in an order of its own, and the
shards take turns claiming their best free slot.  Each shard gets an equal share,
and adding or removing one moves few other keys.  A key finds its shard by one
look-up in the broadcast table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot; ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be given, each once")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    places = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for i, name in enumerate(shards):
            while table[places[i]] is not None:
                places[i] = (places[i] + steps[i]) % slots
            table[places[i]] = name
            free -= 1
            if not free:
                break
    return table


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The table slot of a key, by a hash of its text form; all null keys share one slot."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by its ``key``; columns of these names are replaced.

    The broadcast table has ``slots`` rows whatever the size of ``rows``.
    """
    table = _table(rows.sparkSession, fill_table(shards, slots))
    placed = rows.drop("slot", "shard").withColumn("slot", slot_of(F.col(key), slots))
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in placed.columns], "shard")


def _table(spark: SparkSession, names: list[str]) -> DataFrame:
    distinct = sorted(set(names))
    number = {name: i for i, name in enumerate(distinct)}
    filled = F.split(F.lit(" ".join(str(number[name]) for name in names)), " ")
    slots = spark.range(1).select(F.posexplode(filled).alias("slot", "number"))
    return slots.select("slot", F.element_at(F.array(*map(F.lit, distinct)), F.col("number").cast("int") + 1).alias("shard"))
