"""Placement of documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. Shards take turns claiming their next free slot until the table
is full, which splits it almost evenly. A document's key hashes to a slot.
When a shard is added or removed, most slots keep their owner, so few
documents move.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A prime well above 100 times the number of shards keeps their parts within about 1%.
SLOTS = 65_537


def shard_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Owner (position in ``shards``) of each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shard names must be distinct, at least one and no more than slots")
    first = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, np.int32)
    turn = sorted(range(len(shards)), key=shards.__getitem__)  # the order of the list does not matter
    free = slots
    while free:
        for shard in turn[:free]:
            while owner[first[shard]] >= 0:
                first[shard] = (first[shard] + step[shard]) % slots
            owner[first[shard]] = shard
            free -= 1
    return owner


def assign_shards(rows: DataFrame, shards: list[str], key: Column, slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, the name of the shard that holds each row's key.

    Equal keys share a shard, so a key should be fine-grained: a document id,
    not its source. Null keys share one too. The broadcast table has ``slots`` rows.
    """
    spark = rows.sparkSession
    owners = [(i, shards[o]) for i, o in enumerate(shard_table(shards, slots).tolist())]
    table = spark.createDataFrame(owners, "_slot bigint, shard string")
    columns = [c for c in rows.columns if c != "shard"]
    placed = rows.select(*columns, F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot"))
    return placed.join(F.broadcast(table), "_slot").select(*columns, "shard")
