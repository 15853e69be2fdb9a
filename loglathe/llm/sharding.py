"""Shards of near-equal size over fixed virtual slots.

Records hash into a fixed number of virtual slots. A slot map says which shard holds a slot; it is
built from the bytes per slot and stored by version. Rebalancing edits the map, so only the records of moved
slots change their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglathe.llm.tables import others

SLOTS = 4096


def record_size() -> Column:
    """UTF-8 bytes of ``text`` (null: none) plus one."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record, from its ``doc_id``, or from its text where the id is null."""
    return F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and records per slot, from the columns ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def balanced_map(loads: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map every slot of ``loads`` to a shard from 0 to ``shards`` - 1: (virtual_slot, shard, bytes, records).

    With a ``current`` map, a shard keeps its largest slots up to an even share and gives up the rest; without
    one, all slots are free. Free slots go, largest first, to the shard with the fewest bytes. The number of
    slots is fixed, so they fit in one row.
    """
    if current is None:
        known = loads.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = loads.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    share = loads.agg((F.sum("bytes") / shards).alias("share"))
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(held) <= F.col("share"))
    known = known.join(F.broadcast(share)).withColumn("shard", F.when(stays, F.col("shard"))).drop("share")

    slot = F.struct("bytes", "virtual_slot", "records", "shard")
    rows = known.agg(F.sort_array(F.collect_list(slot), asc=False).alias("slots"))
    free = F.filter("slots", lambda s: s["shard"].isNull())

    def load(shard: Column) -> Column:
        own = F.filter("slots", lambda s: s["shard"] == shard)
        return F.struct(F.aggregate(own, F.lit(0).cast("long"), lambda a, s: a + s["bytes"]).alias("bytes"),
                        shard.cast("int").alias("shard"))

    def place(state: Column, s: Column) -> Column:
        least = state["queue"][0]
        grown = F.struct((least["bytes"] + s["bytes"]).alias("bytes"), least["shard"].alias("shard"))
        queue = F.sort_array(F.concat(F.slice(state["queue"], 2, shards), F.array(grown)))
        return F.struct(queue.alias("queue"), F.array_append(state["placed"], least["shard"]).alias("placed"))

    start = F.struct(F.sort_array(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load)).alias("queue"),
                     F.array().cast("array<int>").alias("placed"))
    placed = rows.select("slots", free.alias("free"), F.aggregate(free, start, place)["placed"].alias("placed"))
    moved = placed.select(F.inline(F.zip_with(
        "free", "placed", lambda s, shard: F.struct(s["virtual_slot"].alias("virtual_slot"), shard.alias("shard"),
                                                    s["bytes"].alias("bytes"), s["records"].alias("records")))))
    return moved.union(known.where("shard is not null").select("virtual_slot", "shard", "bytes", "records"))


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store a map as a new version under ``path`` and read it back; an existing version is an error."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(slot_map.sparkSession, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored version of the map."""
    return spark.read.parquet(f"{path}/version={version}")


def sharded(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and a gapless place ``slot`` in it, from 0.

    ``records`` has ``doc_id``, ``size`` and ``virtual_slot``. Places follow the virtual slot, then ``doc_id``
    and size; equal rows take places of their own in any order. The map must cover all slots that occur. Other
    columns pass through, except those named ``shard`` and ``slot``.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    placed = records.select("virtual_slot", F.struct("*").alias("doc"), (F.row_number().over(within) - 1).alias("place"))
    return placed.join(F.broadcast(starts), "virtual_slot").select(
        *others(records, "shard", "slot"), "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write ``docs`` as one folder ``shard=N`` per shard; large shards are written by several tasks.

    A column of ``docs`` named ``shard`` is left out.
    """
    placed = docs.select(F.struct("*").alias("doc"), virtual_slot(slots).alias("virtual_slot")).join(
        F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").select(*others(docs, "shard"), "shard")
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
