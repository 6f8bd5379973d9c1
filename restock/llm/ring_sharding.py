"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.corpus import corpus_table

#: Places on the ring. A fixed number, so the plan made of them stays small at any table size.
PLACES = 16_384
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, clockwise. A node's place depends on its own name only."""
    return sorted((crc32(f"shard {s} node {v}".encode()) % PLACES, s)
                  for s in range(shards) for v in range(virtual_nodes))


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most rows each shard takes: an even share, widened by ``slack``."""
    even = [rows // shards + (s < rows % shards) for s in range(shards)]
    return [n + int(slack * n) for n in even]


def assign_places(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Split every place's rows over shards: (place, first rank, end rank, shard, first slot).

    Each place belongs to the next virtual node clockwise. A shard first takes the rows of its
    own places; what exceeds its capacity continues clockwise to the next node with room.
    """
    nodes, room = ring(shards), capacities(sum(counts.values()), shards, slack)
    places, filled, parts, rest = [p for p, _ in nodes], [0] * shards, [], []

    def take(place: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard] - filled[shard])
        if n:
            parts.append((place, first, first + n, shard, filled[shard]))
            filled[shard] += n
        return first + n

    for place in sorted(counts):
        at = bisect_left(places, place)
        first = take(place, 0, counts[place], nodes[at % len(nodes)][1])
        if first < counts[place]:
            rest.append((place, first, at))
    for place, first, at in rest:
        while first < counts[place]:
            at += 1
            first = take(place, first, counts[place], nodes[at % len(nodes)][1])
    return parts


def shard_rows(rows: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Without ``slack`` the shards' row counts differ by one at most; with it fewer keys leave
    their own shard when shards are added. Rows meet only within one of 16,384 places of the
    ring; the driver sees one count per place.

    A row's key is the hash of all its values but maps, so rows that share an id spread out too;
    nulls are values like any other. Equal rows each get a slot of their own. Columns named
    shard or slot are replaced. No rows give no rows.
    """
    rows = rows.drop("shard", "slot")
    values = [F.col(f"`{c}`") for c, kind in rows.dtypes if "map<" not in kind and kind != "variant"]
    placed = (rows.withColumn("_ring_hash", F.xxhash64(*values))
              .withColumn("_ring_place", F.pmod("_ring_hash", F.lit(PLACES)).cast("int")))
    counts = {r[0]: r[1] for r in placed.groupBy("_ring_place").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        assign_places(counts, shards, slack),
        "_part_place int, _part_first long, _part_end long, shard int, _part_slot long")
    rank = F.row_number().over(Window.partitionBy("_ring_place").orderBy("_ring_hash")) - 1
    ranked = placed.withColumn("_ring_rank", rank)
    return (ranked.join(F.broadcast(plan), (F.col("_ring_place") == F.col("_part_place"))
                        & (F.col("_ring_rank") >= F.col("_part_first")) & (F.col("_ring_rank") < F.col("_part_end")))
            .withColumn("slot", F.col("_part_slot") + F.col("_ring_rank") - F.col("_part_first"))
            .select(*(F.col(f"`{c}`") for c in rows.columns), "shard", "slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight and its place there; row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    light = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (shard_rows(light, 8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
