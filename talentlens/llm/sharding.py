"""Placing documents in shards through a lookup table.

Every shard ranks the places of a prime-sized table in an order of its own. The
shards take turns, each claiming the first place in its order that is still
free, until the table is full. Shards get equally many places, give or take one,
and when a shard is added or goes, few keys move between the others. A document's
place is a hash of its id modulo the size.
"""

from __future__ import annotations

from math import isqrt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.corpus import read_documents

TABLE_SIZE = 65_537  # prime, and far above the number of shards
SHARDS = 64


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For every place the number of the shard that claimed it.

    ``size`` must be prime: only then does every step lead through all places.
    Any other one raises ``ValueError``.
    """
    if size < 2 or any(size % n == 0 for n in range(2, isqrt(size) + 1)):
        raise ValueError(f"{size} is not prime")
    if not 0 < len(shards) <= size:
        raise ValueError(f"{len(shards)} shards for {size} places")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names repeat")
    next_place = [crc32(f"start {name}".encode()) % size for name in shards]
    step = [crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            place = next_place[shard]
            while table[place] >= 0:
                place = (place + step[shard]) % size
            table[place] = shard
            next_place[shard] = (place + step[shard]) % size
        free -= min(len(shards), free)
    return table


def assign_shards(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id, place, shard`` of every row of ``docs``.

    Equal ids go to one shard, as do all rows without an id. The table has
    ``size`` rows, so each task gets a copy of it and no document is moved.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))],
                                  "place int, shard string")
    placed = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(size)).cast("int").alias("place"))
    return placed.join(F.broadcast(table), "place").select("doc_id", "place", "shard")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, among shards named ``shard-00`` and so on."""
    return assign_shards(read_documents(spark, tables_dir), [f"shard-{i:02d}" for i in range(shards)])
