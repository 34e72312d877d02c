"""Dealing documents to shards of nearly equal bytes by sampled splitters.

Documents are put in the order of a hash of their text, so that equal texts
lie together. A sample of the keys, drawn by size, gives quantiles that cut
this order into ranges; a key that fills several ranges is dealt out among
them. Running sums within the ranges then tell in which shard each document
falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasworks.session import new_output_dir

RANGES = 16  # for each shard
SAMPLES = 32  # keys drawn for each range


def splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut ``rows`` into ``ranges`` of about equal size; a frequent key comes several times.

    About ``SAMPLES`` keys for each range reach the driver, whatever the number of rows.
    """
    wanted = ranges * SAMPLES
    chance = F.pmod(F.xxhash64("tie", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.select("key", F.floor(F.col("size") * wanted / total + chance).alias("n")).filter("n > 0")
    weighed, keys, seen = sorted(map(tuple, drawn.collect())), [], 0
    step = max(sum(n for _, n in weighed) / ranges, 1)
    for key, n in weighed:
        seen += n
        while len(keys) < ranges - 1 and seen >= step * (len(keys) + 1):
            keys.append(key)
    return keys


def _place(keys: list[int], value: Column, or_equal: bool) -> Column:
    """How many of the sorted ``keys`` are less than ``value`` (or equal to it), by halving."""
    if not keys:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(keys).bit_length()))]
    bounds = F.lit(keys).cast("array<long>")

    def halve(at: Column, step: Column) -> Column:
        key = F.get(bounds, at + step - 1)
        return F.when((at + step <= len(keys)) & (key <= value if or_equal else key < value), at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), halve)


def assign_shards(documents: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                  together: float = 0.01) -> DataFrame:
    """Each document's ``shard`` and its place there: (key, size, text_crc32, shard, slot).

    The size is that of the text in UTF-8 plus 16 bytes; a null text counts as
    empty. Shards differ by little more than one document or one group of
    equal texts. Such a group stays in one shard if it fills no more than the
    share ``together`` of it; 0 deals all groups out, for the evenest shards.
    Slots count from 0 without gaps. Repeated rows each get a slot of their own.
    """
    spark = documents.sparkSession
    data = F.coalesce(F.col(text), F.lit(""))
    path = new_output_dir(spark, "shard-keys")
    documents.select(
        F.col(key).alias("id"), (F.octet_length(data) + 16).cast("long").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"), F.xxhash64(data).alias("key"),
        F.xxhash64(key).alias("tie")).write.parquet(path)
    rows = spark.read.parquet(path)
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES
    keys = splitters(rows, total, ranges)
    ranged = rows.withColumn("low", _place(keys, F.col("key"), False)).withColumn(
        "range", F.col("low") + F.pmod("tie", F.greatest(_place(keys, F.col("key"), True) - F.col("low"), F.lit(1))))
    sizes = dict(ranged.groupBy("range").agg(F.sum("size")).collect())  # one for each range
    before = [0]
    for i in range(ranges):
        before.append(before[-1] + sizes.get(i, 0))

    ordered = Window.partitionBy("range").orderBy("key", "tie")
    equal = Window.partitionBy("range", "key")
    here = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = ranged.withColumn("here", here).withColumn(
        "at", F.when(F.sum("size").over(equal) <= together * total / shards, F.min("here").over(equal)).otherwise(
            F.col("here")) + F.get(F.lit(before).cast("array<long>"), F.col("range").cast("int")))
    placed = placed.withColumn("shard", F.floor(F.col("at") * shards / total).cast("int"))
    within = Window.partitionBy("range", "shard").orderBy("key", "tie")
    counts = placed.groupBy("shard", "range").count()  # a shard more than there are ranges at most
    earlier = counts.select("shard", "range", (F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")) - F.col("count")).alias("earlier"))
    return placed.withColumn("nth", F.row_number().over(within)).join(earlier, ["shard", "range"]).select(
        F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("earlier") + F.col("nth") - 1).alias("slot"))
