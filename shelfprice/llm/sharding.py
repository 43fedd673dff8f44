"""Shards of near equal size by a k-d tree over the metadata of texts.

The tree halves the bytes at the weighted median of the widest dimension until it
has the wanted number of leaves. Equal texts stay in one shard unless there are so
many that no even split could hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import row_number_spread
from ..session import staged

# Copies of one text are dealt out in parts above this share of a shard.
LARGEST_GROUP = 0.04
# A coordinate is 24 bits of position and 24 of a hash that separates equal positions.
POSITION_BITS = 24
KEY_BITS = 48
BITS_PER_PASS = 16


def text_prefix(c: Column) -> Column:
    """The first six bytes of a string as a number that sorts like the string."""
    held = F.rpad(F.hex(F.substring(F.encode(F.coalesce(c, F.lit("")), "utf-8"), 1, 6)), 12, "0")
    return F.conv(held, 16, 10).cast("double")


def _positions(items: DataFrame, dims: list[str]) -> DataFrame:
    """Coordinates as sortable keys; the range of each dimension is scaled to 24 bits."""
    ends = items.agg(*[f(d).alias(f"{d}_{n}") for d in dims for n, f in (("lo", F.min), ("hi", F.max))]).first()
    top = (1 << POSITION_BITS) - 1

    def key(d: str) -> Column:
        lo, hi = ends[f"{d}_lo"], ends[f"{d}_hi"]
        if lo is None or hi == lo:
            place = F.lit(0)
        else:
            place = F.floor((F.coalesce(F.col(d), F.lit(lo)) - lo) / F.lit(hi - lo) * top)
        spread = F.shiftrightunsigned(F.xxhash64("text_key", "part", F.lit(d)), 64 - (KEY_BITS - POSITION_BITS))
        return F.shiftleft(place.cast("long"), KEY_BITS - POSITION_BITS) + spread

    return items.select("text_key", "part", "weight", *[key(d).alias(d) for d in dims])


def _medians(items: DataFrame, node: Column, axis: dict[int, str], share: dict[int, float]) -> dict[int, int]:
    """For each node, the key below which lies its share of the weight.

    Each pass sums the weights in at most 2^16 ranges per node and keeps the range
    that holds the wanted point, so only one row per node reaches the driver.
    """
    key = F.coalesce(*[F.when(node == n, F.col(d)) for n, d in axis.items()])
    placed = items.select(node.alias("node"), key.alias("key"), "weight")
    total = {r["node"]: r["w"] for r in placed.groupBy("node").agg(F.sum("weight").alias("w")).collect()}
    low = dict.fromkeys(axis, 0)
    before = dict.fromkeys(axis, 0)
    for shift in range(KEY_BITS - BITS_PER_PASS, -1, -BITS_PER_PASS):
        inside = F.lit(False)
        goal = F.lit(None).cast("double")
        for n in total:
            inside = inside | ((F.col("node") == n) & (F.shiftright("key", shift + BITS_PER_PASS)
                                                       == low[n] >> (shift + BITS_PER_PASS)))
            goal = F.when(F.col("node") == n, F.lit(total[n] * share[n] - before[n])).otherwise(goal)
        ranges = (placed.filter(inside).groupBy("node", F.shiftright("key", shift).alias("bin"))
                  .agg(F.sum("weight").alias("w")))
        upto = F.sum("w").over(Window.partitionBy("node").orderBy("bin"))
        found = (ranges.withColumn("upto", upto).filter(F.col("upto") >= goal)
                 .groupBy("node").agg(F.min_by(F.struct("bin", "w", "upto"), "bin").alias("at")).collect())
        for r in found:
            n, at = r["node"], r["at"]
            low[n] = at["bin"] << shift
            before[n] += at["upto"] - at["w"]
            if shift == 0 and total[n] * share[n] - before[n] > at["w"] / 2:
                low[n] += 1  # the item at the median goes to the nearer side
    return low


def kd_shards(items: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """``items`` (text_key, part, weight and one key per dimension) with their ``shard``.

    A node of several leaves is cut on the dimension in which its items reach
    furthest; the driver holds one row per node.
    """
    shard = F.lit(0)
    leaves = {0: shards}  # first shard of a node -> its number of leaves
    while any(n > 1 for n in leaves.values()):
        open_nodes = [n for n, k in leaves.items() if k > 1]
        reach = (items.select(shard.alias("node"), *dims).filter(F.col("node").isin(open_nodes)).groupBy("node")
                 .agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims]).collect())
        axis = {r["node"]: max(dims, key=lambda d, r=r: r[d]) for r in reach}
        if not axis:
            break
        node = F.when(shard.isin(open_nodes), shard)
        share = {n: (leaves[n] // 2) / leaves[n] for n in axis}
        cuts = _medians(items.filter(shard.isin(open_nodes)), node, axis, share)
        step = F.lit(0)
        for n, cut in cuts.items():
            step = F.when((shard == n) & (F.col(axis[n]) >= cut), leaves[n] // 2).otherwise(step)
        for n in open_nodes:
            half = leaves[n] // 2
            leaves[n + half] = leaves[n] - half
            leaves[n] = half
        items = staged(items.select("*", (shard + step).alias("_node")).drop("shard")
                       .withColumnRenamed("_node", "shard"))
        shard = F.col("shard")
    return items if "shard" in items.columns else items.withColumn("shard", F.lit(0))


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    label_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, counted from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), and the
    shards' sizes are near equal. Repeated rows each get a slot; an empty table
    gives no rows.
    """
    text = F.col(text_col)
    rows = staged(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "utf-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        *[text_prefix(F.col(c)).alias(f"dim_{c}") for c in label_cols]))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most shards / LARGEST_GROUP texts can be that heavy, so this table is small at any scale.
    largest = LARGEST_GROUP * total / shards
    heavy = (rows.groupBy("text_key").agg(F.sum("size").alias("held")).filter(F.col("held") > largest)
             .select("text_key", F.ceil(F.col("held") / largest).alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts")), F.lit(0))
    rows = rows.join(F.broadcast(heavy), "text_key", "left").withColumn("part", part).drop("parts")
    dims = ["dim_id", "dim_size", *[f"dim_{c}" for c in label_cols]]
    items = rows.groupBy("text_key", "part").agg(
        F.sum("size").alias("weight"), F.min("doc_id").cast("double").alias("dim_id"),
        F.max(F.log2("size")).alias("dim_size"), *[F.min(f"dim_{c}").alias(f"dim_{c}") for c in label_cols])
    placed = kd_shards(staged(_positions(staged(items), dims)), dims, shards)
    sharded = (rows.join(placed.select("text_key", "part", "shard"), ["text_key", "part"])
               .select("doc_id", "size", "text_crc32", "shard", "text_key"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_key").asc()]
    return (row_number_spread(sharded, ["shard"], order, "slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")))
