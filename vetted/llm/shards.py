"""Even shards that keep linked documents together: balanced label propagation.

Every document starts in a shard given by its hash.  In each round, the linked
documents of a group move to the shard that holds most of their neighbours among those
with room for the whole group.  Refused groups try again until none fits anywhere.
The other documents then fill the shards to equal counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetted.llm.common import running_total, spread

_PIECES = 256


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    Documents with equal texts are linked (null counts as the empty text).  The
    shards' document counts differ by one at most, and ``slot`` counts from 0 in
    each.  A group larger than half a shard is treated as several, since no shard
    could take it whole.  ``size`` is the text's bytes plus 8.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    items = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.md5(text).alias("print")).checkpoint()
    total = items.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    half = max(1, quota[-1] // 2)
    groups = items.groupBy("print").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1") \
        .select("print", F.expr(f"int((copies - 1) div {half}) + 1").alias("parts"))
    member = items.join(groups, "print", "left").withColumn("part", F.when(
        F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("parts")))).drop("parts")
    linked = member.where("part IS NOT NULL").withColumn("start", spread(F.col("doc_id"), shards, 7))
    waiting = linked.groupBy("print", "part", "start").agg(F.count(F.lit(1)).alias("votes")) \
        .groupBy("print", "part").agg(F.sum("votes").alias("n"), F.map_from_entries(
            F.collect_list(F.struct("start", "votes"))).alias("votes")).checkpoint()
    placed = docs.sparkSession.createDataFrame([], "print string, part bigint, shard int, n bigint")
    taken = dict.fromkeys(range(shards), 0)
    while True:
        room = F.array(*[F.lit(quota[s] - taken[s]) for s in range(shards)])
        fits = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.get(room, s) >= F.col("n"))
        best = F.array_max(F.transform(fits, lambda s: F.struct(
            F.coalesce(F.try_element_at("votes", s), F.lit(0)).alias("votes"),
            F.xxhash64("print", "part", s).alias("chance"), s.alias("shard"))))
        choice = waiting.select("print", "part", "n", best["shard"].alias("shard")).where("shard IS NOT NULL")
        # Large groups go first, while there is room for them.
        bucket = spread(F.col("print"), _PIECES, 3) - F.log2("n").cast("int") * _PIECES
        queue = running_total(choice.withColumn("bucket", bucket), ["shard"], "bucket", ["print", "part"], "n", "before")
        moved = queue.where(F.col("before") + F.col("n") <= F.get(room, F.col("shard"))) \
            .select("print", "part", "shard", "n").checkpoint()
        placed = placed.union(moved)
        new = {r.shard: r.n for r in moved.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        if not new:
            break
        for s, n in new.items():
            taken[s] += n
        waiting = waiting.join(moved.select("print", "part"), ["print", "part"], "left_anti").checkpoint()
    with_shard = member.join(placed.drop("n"), ["print", "part"], "left") \
        .withColumn("one", F.lit(1)).withColumn("bucket", spread(F.struct("doc_id", "print"), _PIECES, 5))
    order = ["doc_id", "print"]
    fixed = running_total(with_shard.where("shard IS NOT NULL"), ["shard"], "bucket", order, "one", "slot")
    free = running_total(with_shard.where("shard IS NULL").drop("shard").withColumn("all", F.lit(0)),
                         ["all"], "bucket", order, "one", "place")
    ends = list(accumulate(quota[s] - taken[s] for s in range(shards)))
    shard = sum(((F.col("place") >= e).cast("int") for e in ends[:-1]), F.lit(0))
    shift = F.array(*[F.lit(quota[s] - e) for s, e in enumerate(ends)])  # taken minus the places before
    free = free.withColumn("shard", shard).withColumn("slot", F.col("place") + F.get(shift, F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
               F.col("slot").cast("bigint").alias("slot")]
    return fixed.select(columns).union(free.select(columns))
