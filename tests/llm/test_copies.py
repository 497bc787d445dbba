"""Duplicates, shards and archives against plain versions on small tables."""

import collections
import hashlib
import random
import re

from pyspark.sql import functions as F

from cargoflow.llm import block_names, sharding, simhash, warc
from cargoflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, component long, SHARD string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def test_exact_duplicates_equal_grouping(spark):
    long = "abc " * 6000
    texts = ["a  b", "a b", "a\tb", " a b", None, "", " ", "\n", long, long + "x", long, "é" * 5000, "é" * 5000] + ["copy"] * 60
    groups = collections.defaultdict(list)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(plain):
        groups[t].append(i)
    rows = block_names.exact_duplicates(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (own[0], len(own), r.doc_id == own[0])
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert block_names.exact_duplicates(docs(spark, [])).count() == 0


def test_components_equal_union_find(spark):
    random.seed(3)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    want = {n: min(m for m in root if find(m) == find(n)) for n in root if any(n in e and e[0] != e[1] for e in edges)}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(want) and {r.node: r.component for r in found} == want


def test_simhash_groups_equal_all_pairs(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    base = [[random.choice(words) for _ in range(300)] for _ in range(12)]
    texts = [None, "", " ", "One two", "one TWO"]
    for b in base:
        for _ in range(6):
            changed = list(b)
            changed[random.randrange(len(b))] = random.choice(words)
            texts.append(" ".join(changed))
    prints = [simhash.simhash(t.encode() if t else None) & (1 << 64) - 1 for t in texts]
    near = [{j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3} for p in prints]
    lowest = {}
    for i in range(len(texts)):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        lowest[i] = min(seen)
    rows = simhash.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == lowest and len(rows) == len(texts)
    kept = simhash.keep_one_of_each_group(docs(spark, texts)).select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(lowest.values())


def test_long_runs_find_the_same_groups(monkeypatch):
    import numpy as np

    random.seed(9)
    mask = simhash.block_masks(3, 6)[0]
    free = [k for k in range(64) if not mask >> k & 1]
    prints = np.unique(np.array([sum(1 << k for k in random.sample(free, random.randrange(4))) for _ in range(300)], np.uint64))
    pairs = simhash.close_roots(prints, 3, mask)
    monkeypatch.setattr(simhash, "PAIRWISE_RUN", 0)
    assert (simhash.close_roots(prints, 3, mask) == pairs).all()


def test_shards_are_even_and_slots_gapless(spark):
    keys = [None] * 400 + [5] * 300 + list(range(1000, 1500))
    rows = spark.createDataFrame([(k, "same") for k in keys], "doc_id long, shares string")
    by_shard = collections.defaultdict(list)
    for r in sharding.assign_shards(rows, "doc_id", 7).collect():
        by_shard[r.shard].append(r.slot)
    assert sorted(by_shard) == list(range(7)) and sum(map(len, by_shard.values())) == len(keys)
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.assign_shards(rows.limit(0), "doc_id", 7).count() == 0
    clashing = spark.createDataFrame([(1, "old", 9)], "doc_id long, SHARD string, Slot int")
    assert [(r.doc_id, r.shard, r.slot) for r in sharding.assign_shards(clashing, "doc_id", 1).select("doc_id", "shard", "slot").collect()] == [(1, 0, 0)]


def test_headroom_limits_movement():
    loads = {c: 3 for c in range(0, sharding.CELLS, 4)}
    place = lambda shards: {(c, k): s for c, lo, hi, s, _ in sharding.spread(loads, shards, 64, 0.25) for k in range(lo, hi)}
    before, after = place(10), place(11)
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)


def test_archive_round_trip_and_filters(spark):
    html = ["<p>long enough to be worth a revisit</p>" * 4, None, "", "short", "short", "é" * 99]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", html[i % 6], "r") for i in range(18)], "page_id long, url string, html string, size string")
    rows = {r.page_id: r for r in warc.archived_pages(pages, "page_id", "url", "html").collect()}
    for i in range(18):
        data = (html[i % 6] or "").encode()
        again = len(data) >= 100 and i >= 6
        want = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", i % 6 if again else None)
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].record_type, rows[i].refers_to) == want
    assert warc.archived_pages(pages.where(F.lit(False)), "page_id", "url", "html").count() == 0
