"""Placement of rows on shards through a lookup table filled by permutations.

Every shard has its own preferred order of the slots of a prime-sized table, and
the shards take turns claiming their next free slot. The shares come out almost
equal, and when a shard is added or removed most slots keep their shard. A row's
key picks a slot by hash, so placing it takes one look into the broadcast table.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # a prime, so that every step visits all slots


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Number of the shard that holds each slot; ``size`` must be a prime over the number of shards."""
    if not 0 < len(shards) < size:
        raise ValueError("there must be at least one shard and fewer shards than slots")
    following, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        following.append(int.from_bytes(digest[:8], "big") % size)
        steps.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[following[shard]] >= 0:
                following[shard] = (following[shard] + steps[shard]) % size
            table[following[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add column ``out``, the name of the shard of each row; equal keys share one, null keys too.

    The table has a fixed number of slots, so its broadcast doesn't grow with the
    data. All other columns stay; one named like ``out`` is replaced.
    """
    spark = rows.sparkSession
    table = spark.range(1).select(F.posexplode(F.from_json(
        F.lit(json.dumps([shards[s] for s in lookup_table(shards)])), "array<string>")).alias("_slot", "_shard"))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(TABLE_SIZE)).cast("int")
    return (rows.drop(out).withColumn("_slot", slot).join(F.broadcast(table), "_slot")
            .withColumnRenamed("_shard", out).drop("_slot"))
