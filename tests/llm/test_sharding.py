import random

from pyspark.sql import functions as F

from loglathe.llm.sharding import balanced_map, record_size, sharded, slot_loads, store_map, virtual_slot, write_shards
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents


def records(docs, slots=4096):
    return docs.select("doc_id", "text", record_size().alias("size"), virtual_slot(slots).alias("virtual_slot"))


def test_shards_hold_near_equal_bytes_and_gapless_places(spark):
    rng = random.Random(1)
    texts = ["x" * min(20_000, int(rng.paretovariate(1.1) * 300)) for _ in range(3000)] + ODD_TEXTS
    rows = records(documents(spark, texts))
    got = sharded(rows, balanced_map(slot_loads(rows), 16)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 1 for r in got)
    places, sizes = {}, [0] * 16
    for r in got:
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes) - min(sizes) < 0.001 * sum(sizes) / 16 + 100


def test_rebalancing_moves_few_slots_and_evens_the_shards(spark, tmp_path):
    loads = spark.range(512).select(F.col("id").cast("int").alias("virtual_slot"),
                                    (F.col("id") % 7 + 100).alias("bytes"), F.lit(1).cast("long").alias("records"))
    before = store_map(balanced_map(loads, 4), str(tmp_path / "map"), 0)
    same = balanced_map(loads, 4, before)
    after = store_map(balanced_map(loads, 5, before), str(tmp_path / "map"), 1)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (before, after))
    moved = [s for s in old if old[s] != new[s]]
    assert len(new) == 512 and len(moved) < 512 / 5 + 10
    sums = [r[1] for r in after.groupBy("shard").agg(F.sum("bytes")).collect()]
    assert len(sums) == 5 and max(sums) - min(sums) <= 110
    assert sum(old[r.virtual_slot] != r.shard for r in same.collect()) <= 8


def test_odd_rows_and_written_shards(spark, tmp_path):
    rows = [(1, "a", None, None, None)] * 3 + [(None, t, None, None, None) for t in ("b", "c", None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("slot", F.lit(1)).withColumn("records", F.lit(1))
    placed = records(docs)
    slot_map = balanced_map(slot_loads(placed), 2)
    assert sharded(placed, slot_map).count() == 6
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 6
    clashing = docs.selectExpr("*", "7 as shard", "8 as start", "9 as place", "10 as virtual_slot")
    write_shards(clashing, slot_map, str(tmp_path / "clashing"))
    written = spark.read.parquet(str(tmp_path / "clashing")).collect()
    assert len(written) == 6 and all((r.start, r.place, r.virtual_slot) == (8, 9, 10) and r.shard in (0, 1) for r in written)
    extra = sharded(placed.selectExpr("*", "7 as shard", "8 as start", "9 as place", "10 as slot"), slot_map).collect()
    assert len(extra) == 6 and all((r.start, r.place) == (8, 9) and r.shard in (0, 1) and r.slot < 6 for r in extra)
    none = records(documents(spark, []))
    assert sharded(none, balanced_map(slot_loads(none), 2)).count() == 0
