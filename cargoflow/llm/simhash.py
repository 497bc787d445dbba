"""SimHash fingerprints and near-duplicate groups by the pigeonhole principle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.components import connected_components
from cargoflow.llm.storage import free_name, stored

# A run of up to this many fingerprints is compared pair by pair; a longer one by flipping bits.
PAIRWISE_RUN = 4096


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the words of ``text``, A-Z lower-cased.

    A bit is set if it is set in over half of the hashes of all word shingles,
    repeats included.  A shorter text counts as one shingle; no word gives 0.
    """
    words = text.lower().split() if text else []  # on bytes, both know ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash_column(text: Column, shingle: int = 3) -> Column:
    """SimHash of a string column as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text.cast("binary"))


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - max_distance`` out of ``blocks`` bit blocks.

    Differing bits fall into ``max_distance`` blocks at most, so two close
    fingerprints agree on all blocks of at least one choice.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def _join_roots(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Unite the sets of ``i[k]`` and ``j[k]`` for all k; afterwards every parent is a root."""
    while len(i):
        ri, rj = parent[i], parent[j]
        apart = ri != rj
        i, j, ri, rj = i[apart], j[apart], ri[apart], rj[apart]
        np.minimum.at(parent, np.maximum(ri, rj), np.minimum(ri, rj))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def close_roots(prints: np.ndarray, max_distance: int, mask: int) -> np.ndarray:
    """For sorted distinct fingerprints that agree on ``mask``: the index of each one's group by closeness.

    Every pair within ``max_distance`` bits ends in one group.  Long runs look
    up each pattern of flipped free bits instead of comparing all pairs, so
    the work grows with the length of the run, not with its square.
    """
    parent = np.arange(len(prints))
    if len(prints) <= PAIRWISE_RUN:
        for start in range(0, len(prints), 512):
            part = prints[start : start + 512, None] ^ prints[None, :]
            i, j = np.nonzero(np.bitwise_count(part) <= max_distance)
            _join_roots(parent, i + start, j)
        return parent
    free = [1 << k for k in range(64) if not mask >> k & 1]
    for n in range(1, max_distance + 1):
        for flipped in combinations(free, n):
            other = prints ^ np.uint64(sum(flipped))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            found = np.flatnonzero(prints[at] == other)
            _join_roots(parent, found, at[found])
    return parent


def _links_of_runs(batches: Iterator[pa.RecordBatch], masks: list[int], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Verified links among rows sorted by (choice, block_key, fingerprint); a run may span batches."""

    def linked(choice, prints, nodes):
        bounds = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | ((prints[1:] ^ prints[:-1]) & mask_of[choice[1:]] != 0), True])
        a, b = [], []
        for k in np.flatnonzero(np.diff(bounds) > 1):
            lo, hi = bounds[k], bounds[k + 1]
            order = np.argsort(prints[lo:hi])
            root = close_roots(prints[lo:hi][order], max_distance, masks[choice[lo]])
            moved = np.flatnonzero(root != np.arange(hi - lo))
            a.append(nodes[lo:hi][order][moved])
            b.append(nodes[lo:hi][order][root[moved]])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (a, b)], ["a", "b"]
        )

    mask_of = np.array(masks, np.uint64)
    rest: list[np.ndarray] | None = None
    for batch in batches:
        rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("choice", "fingerprint", "node")]
        rows[1] = rows[1].view(np.uint64)
        if rest is not None:
            rows = [np.concatenate(x) for x in zip(rest, rows)]
        if not len(rows[0]):
            continue
        keys = rows[1] & mask_of[rows[0]]
        last = np.flatnonzero((keys != keys[-1]) | (rows[0] != rows[0][-1]))
        cut = last[-1] + 1 if len(last) else 0
        rest = [x[cut:] for x in rows]
        if cut:
            yield linked(*(x[:cut] for x in rows))
    if rest is not None and len(rest[0]):
        yield linked(*rest)


def close_links(prints: DataFrame, max_distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links ``a, b`` that connect all of ``prints(fingerprint, node)`` within ``max_distance`` bits.

    Each fingerprint (they must be distinct) goes out once per choice of
    blocks; rows with equal blocks meet in one sorted run, where the Hamming
    distance is verified.  A run returns one link per member at most, never
    all of its pairs.
    """
    masks = block_masks(max_distance, blocks)
    choices = F.explode(F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("block_key")) for k, m in enumerate(masks))))
    rows = prints.select("fingerprint", "node", choices.alias("c")).select("c.choice", "c.block_key", "fingerprint", "node")
    runs = rows.repartition("choice", "block_key").sortWithinPartitions("choice", "block_key")
    return runs.mapInArrow(lambda batches: _links_of_runs(batches, masks, max_distance), "a long, b long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3, blocks: int = 6
) -> DataFrame:
    """Fingerprint and group of every row of ``docs``.

    Rows whose fingerprints differ in ``max_distance`` bits or fewer are
    linked, and a group is everything that links reach.  Returns one row per
    input row: the id column, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the group.

    Equal fingerprints are merged before the search, so a large group of
    copies counts once.  Null and wordless texts have fingerprint 0 and are
    linked like any other; a null id is no name for a group, so a group of
    nothing but null ids has a null component.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), simhash_column(F.col(text_col), shingle).alias("fingerprint")), "simhash_prints"
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    nodes = stored(distinct.where(F.col("node").isNotNull()), "simhash_nodes")
    groups = connected_components(close_links(nodes, max_distance, blocks))
    named = stored(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "simhash_groups"
    )
    return prints.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest id stays.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, **how)
    gone = free_name(docs, "duplicate_id")
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(gone)).distinct()
    return docs.join(dropped, F.col(id_col) == F.col(gone), "left_anti")
