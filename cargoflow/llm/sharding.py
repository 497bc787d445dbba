"""Shards of equal load by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.llm.storage import free_name, stored

# The ring is divided into this many cells of keys; a cell's rows are numbered in parts.
CELLS = 1 << 14
SALTS = 32


def ring(shards: int, virtual_nodes: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """Virtual nodes as sorted ``(cell, shard)``; those of a shard don't depend on the other shards."""
    return sorted((xxhash.xxh64_intdigest(f"{s}/{v}") % cells, s) for s in range(shards) for v in range(virtual_nodes))


def spread(loads: dict[int, int], shards: int, virtual_nodes: int, headroom: float, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Share out the keys of every cell: ``(cell, low, high, shard, slot)`` for its keys low to high - 1.

    A key belongs to the next virtual node clockwise.  A shard takes its own
    keys up to its capacity; what overflows continues clockwise to the next
    shard with room.  ``slot`` is the shard's load before these keys.
    """
    nodes, total = ring(shards, virtual_nodes, cells), sum(loads.values())
    room = [int((total // shards + (s < total % shards)) * (1 + headroom)) for s in range(shards)]
    used, after, out, over = [0] * shards, list(range(1, len(nodes))) + [0], [], []

    def take(cell: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - used[shard])
        if n > 0:
            out.append((cell, low, low + n, shard, used[shard]))
            used[shard] += n
        return low + max(n, 0)

    for cell in sorted(loads):
        node = bisect_left(nodes, (cell, -1)) % len(nodes)
        low = take(cell, 0, loads[cell], nodes[node][1])
        if low < loads[cell]:
            over.append((cell, low, loads[cell], node))
    for cell, low, high, node in over:
        while low < high:
            low = take(cell, low, high, nodes[node][1])
            if low < high:
                # Skip nodes of full shards for good, so that the walk stays short.
                step = after[node]
                while used[nodes[step][1]] >= room[nodes[step][1]]:
                    step = after[step]
                after[node] = node = step
    return out


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 64, headroom: float = 0.0
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless number in its shard.

    Each shard holds at most (1 + ``headroom``) times its equal share of rows;
    with no headroom, shards differ by one row at most.  More headroom leaves
    more keys where they were when a shard is added.

    Only the load of each ring cell, of which there are ``CELLS``, reaches the
    driver; the shares that it gives out return as a table of that size.  Rows
    are numbered in ``SALTS`` parts of a cell, so a key that fills a third of
    the table is spread over many tasks.  Null keys share one place on the
    ring.  Rows are written once with their part, which must not change when a
    task runs again; for wide tables, pass the key columns and join later.
    """
    spark = rows.sparkSession
    cell, salt, place, before, at, shares = (
        free_name(rows, c) for c in ("ring_cell", "cell_part", "part_rank", "rows_before", "share_cell", "shares")
    )
    hashed, part = F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS)).cast("int"), F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    parted = stored(rows.withColumns({cell: hashed, salt: part}), "ring_rows")
    loads = stored(parted.groupBy(cell, salt).agg(F.count(F.lit(1)).alias("n")), "ring_loads")
    given = spark.createDataFrame(
        spread({r[0]: r[1] for r in loads.groupBy(cell).agg(F.sum("n")).collect()}, shards, virtual_nodes, headroom),
        "cell int, low long, high long, shard int, slot long",
    )
    table = given.groupBy(F.col("cell").alias(at)).agg(F.collect_list(F.struct("low", "high", "shard", "slot")).alias(shares))
    earlier = Window.partitionBy(cell).orderBy(salt).rowsBetween(Window.unboundedPreceding, -1)
    offsets = loads.select(cell, salt, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    order = Window.partitionBy(cell, salt).orderBy(*(F.col(c) for c in rows.columns))
    numbered = parted.withColumn(place, F.row_number().over(order) - 1).join(offsets, [cell, salt])
    nth = F.col(before) + F.col(place)
    # The table has CELLS rows at most, each with a share for few shards, so it fits every executor.
    share = F.filter(F.col(shares), lambda s: (s["low"] <= nth) & (nth < s["high"]))[0]
    return (
        numbered.join(F.broadcast(table), F.col(cell) == F.col(at))
        .withColumn(shares, share)
        .select(*(F.col(c) for c in rows.columns if c.lower() not in ("shard", "slot")), F.col(shares)["shard"].alias("shard"), (F.col(shares)["slot"] + nth - F.col(shares)["low"]).alias("slot"))
    )
