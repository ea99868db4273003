"""Deal rows to shards through fixed virtual slots.

Rows hash to thousands of slots that never change; only the small map from
slot to shard does. Rebalancing edits that map, so few rows move, and each
edit is kept as a new version.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironyml.llm.staging import staged
from ironyml.sources.store import latest_snapshot, publish_table

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def even_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first map: slots dealt in turn, whatever they hold."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(
    slot_shard: dict[int, int], slot_bytes: dict[int, int], shards: int, tolerance: float = 0.001
) -> dict[int, int]:
    """Edit a map until the extreme shards differ by ``tolerance`` of the mean, or no edit helps.

    Each step takes the fullest and the emptiest shard and moves one slot
    between them, or swaps two, whichever leaves them most equal. Slots on
    shards that no longer exist are first dealt to the emptiest ones.
    """
    edited = dict(slot_shard)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    loads = [0] * shards
    homeless = []
    for slot, shard in edited.items():
        item = (slot_bytes.get(slot, 0), slot)
        if shard < shards:
            held[shard].append(item)
            loads[shard] += item[0]
        else:
            homeless.append(item)
    for size, slot in sorted(homeless, reverse=True):
        shard = loads.index(min(loads))
        held[shard].append((size, slot))
        loads[shard] += size
        edited[slot] = shard
    while True:
        full, free = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[free]
        back = [(0, -1), *sorted(held[free])]  # slot -1: nothing comes back
        best = (gap, None, None)
        for out in held[full]:
            at = bisect_left(back, (out[0] - gap / 2, -1))
            for item in back[max(0, at - 1) : at + 1]:
                best = min(best, (abs(gap - 2 * (out[0] - item[0])), out, item), key=lambda b: b[0])
        left, out, item = best
        if out is None or left >= gap or gap <= tolerance * sum(loads) / shards:
            return edited
        moves = [(out, full, free)] + ([(item, free, full)] if item[1] >= 0 else [])
        for moved, source, target in moves:
            held[source].remove(moved)
            held[target].append(moved)
            loads[source] -= moved[0]
            loads[target] += moved[0]
            edited[moved[1]] = target


def save_map(spark: SparkSession, slot_shard: dict[int, int], version: int, root: str) -> DataFrame:
    """Publish one version of a map and return it as ``virtual_slot, shard``."""
    table = spark.createDataFrame(
        [(version, slot, shard) for slot, shard in slot_shard.items()],
        "version int, virtual_slot int, shard int",
    )
    return spark.read.parquet(publish_table(table, root)).drop("version")


def latest_map(spark: SparkSession, root: str) -> tuple[int, dict[int, int]] | None:
    """Version and content of the newest map under ``root``, or None."""
    path = latest_snapshot(spark, root)
    if path is None:
        return None
    rows = spark.read.parquet(path).collect()  # one row for each slot
    return rows[0]["version"], {row["virtual_slot"]: row["shard"] for row in rows}


def shard_rows(rows: DataFrame, key: str, size: str, shards: int, map_root: str, slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, ``virtual_slot`` and ``slot``, a row's place in its shard.

    ``rows`` should be narrow (keys, sizes, checksums): it is written once,
    as both the slot sizes and the result need it. Shard sizes come out as
    equal as whole slots allow. Places run from 0 without gaps, in key order
    within each slot, so no shard is ever sorted as a whole. Only per-slot
    sums, at most ``slots`` rows, reach the driver. The newest slot map under
    ``map_root`` is edited and saved as its next version, so rows that were
    dealt before mostly stay where they are; repeated rows share a shard. An empty input gives an
    empty result; columns named like the added ones are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "virtual_slot", "slot")
    rows = staged(rows.withColumn("virtual_slot", slot_of(F.col(key), slots)), "slotted-rows")
    held = rows.groupBy("virtual_slot").agg(F.sum(size).alias("size"), F.count("*").alias("n")).collect()
    version, known = latest_map(spark, map_root) or (0, {})
    if len(known) != slots:
        known = even_map(shards, slots)
    slot_map = save_map(spark, rebalance(known, {r[0]: r[1] or 0 for r in held}, shards), version + 1, map_root)
    counts = spark.createDataFrame([(r[0], r[2]) for r in held], "virtual_slot int, n long")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, size)) - 1
    # At most one row for each slot: always small enough to broadcast.
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(starts.drop("n")), "virtual_slot")
        .withColumn("slot", F.col("start") + F.col("place"))
        .drop("start", "place")
    )
