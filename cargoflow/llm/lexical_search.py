"""Ranked lexical search: posting lists in blocks of similar documents, skipped by exact bounds."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cargoflow.llm.storage import free_name, stored

# ASCII letters in lower case and digits as they are, other ASCII characters as spaces, further bytes as they are.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
QUERIES_AT_ONCE = 500
# Documents of one cluster, on average, and cells of the matrix that a task holds at once.
CLUSTER = 64
CELLS = 8_000_000
# One document in so many is scored first, for a score that each query's last hit can't be below.
FIRST_LOOK = 64


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters and digits and of all characters beyond ASCII; A to Z in lower case."""
    return text.translate(TERM_BYTES).split()


def query_terms(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, counts``: the number of terms of each text that has one, and how often it holds each term of ``columns``."""
    id_type = to_arrow_type(docs.schema["id"].dataType)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, terms, counts = [], [], [], []
            for name, text in zip(*batch.columns):
                if words := terms_of(text.as_py() or b""):
                    found = Counter(map(columns.get, words))
                    found.pop(None, None)
                    ids.append(name.as_py())
                    sizes.append(len(words))
                    terms.append(list(found))
                    counts.append(list(found.values()))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(sizes, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)], ["id", "n", "terms", "counts"])

    rows = docs.select("id", F.col("text").cast("binary"))
    return rows.mapInArrow(counted, f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


class Blocks:
    """Posting lists of some documents, each cut into blocks of similar documents with the largest impact of every term."""

    def __init__(self, impacts: np.ndarray):
        some = impacts[:: CLUSTER]
        likeness = impacts @ (some / (np.linalg.norm(some, axis=1, keepdims=True) + 1)).T
        nearest = likeness.argmax(axis=1)
        self.order = np.argsort(nearest, kind="stable")
        self.impacts, self.cluster = impacts[self.order], nearest[self.order]
        self.largest = self.impacts.max(axis=0)

    def of(self, term: int, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with ``term``, where their blocks start, and each block's largest impacts of ``terms``."""
        listed = np.flatnonzero(self.impacts[:, term])
        starts = np.flatnonzero(np.diff(self.cluster[listed], prepend=-1))
        return listed, starts, np.maximum.reduceat(self.impacts[np.ix_(listed, terms)], starts, axis=0)

    def search(self, terms: np.ndarray, weights: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score is positive and not below ``floor``, with their scores.

        Terms that can't reach the floor together needn't be entered: a
        document with no other term stays below.  In the lists of the others,
        a block is skipped only if its largest impacts stay below the floor.
        """
        most = self.largest[terms] * weights
        rising = np.argsort(most)
        entered = terms[rising[np.cumsum(most[rising]) >= max(floor, 1)]]
        wanted = np.zeros(len(self.order), bool)
        for term in entered:
            if self.largest[term]:
                listed, starts, summary = self.of(term, terms)
                sizes = np.diff(starts, append=len(listed))
                wanted[listed[np.repeat(summary @ weights >= floor, sizes)]] = True
        found = np.flatnonzero(wanted)
        # All values are whole numbers far below 2**53, so these sums are exact.
        scores = self.impacts[np.ix_(found, terms)] @ weights
        good = (scores >= floor) & (scores > 0)
        return self.order[found[good]], scores[good].astype(np.int64)


def best_documents(rows: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], floors: list[int], width: int, documents: int, length: int, hits: int) -> DataFrame:
    """``query, id, score``: what each task's documents can give to the ``hits`` best of every query."""
    id_type = to_arrow_type(rows.schema["id"].dataType)
    by_rank = lambda hit: (-hit[1], hit[0] is not None, hit[0])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, floor = [[] for _ in queries], list(floors)
        step = max(CLUSTER, CELLS // max(width, 1))
        for batch in (full.slice(at, step) for full in batches for at in range(0, full.num_rows, step)):
            ids, n = batch.column("id"), batch.column("n").to_numpy()
            terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
            size = 10 + 90 * n * documents // length
            impacts = np.zeros((len(n), width))
            impacts[row, terms.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 8 * size[row])
            blocks = Blocks(impacts)
            for q, (columns, weights) in enumerate(queries):
                found, scores = blocks.search(columns, weights, floor[q])
                if len(found):
                    best[q] = sorted(best[q] + list(zip(ids.take(pa.array(found)).to_pylist(), scores.tolist())), key=by_rank)[:hits]
                    if len(best[q]) == hits:
                        floor[q] = max(floor[q], best[q][-1][1])
        flat = [(q, *hit) for q, own in enumerate(best) for hit in own]
        numbers, names, scores = zip(*flat) if flat else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(names, id_type), pa.array(scores, pa.int64())], ["query", "id", "score"])

    found = rows.mapInArrow(searched, f"query int, id {rows.schema['id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hits)


def ranked_search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text", hits: int = 10
) -> DataFrame:
    """The ``hits`` documents with the highest scores above zero for every row of ``queries``, among all of ``docs``.

    A term's weight falls with the documents that hold it; its impact grows
    with its occurrences and falls with the document's length.  A score sums
    weight times impact over the query's distinct terms.

    Returns the query's id, ``rank`` (from 1), the document's id and
    ``score``; equal scores rank by id, rows without an id first.  Null and
    empty texts match nothing.  Rows that repeat an id are documents or queries
    of their own.  Queries are searched ``QUERIES_AT_ONCE`` at a time, so what
    goes to every task is bounded.
    """
    spark, plain = docs.sparkSession, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    name = id_col if id_col.lower() != query_id.lower() else free_name(queries, id_col)
    out, rest = [], queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).toLocalIterator()
    while batch := list(islice(rest, QUERIES_AT_ONCE)):
        asked = [sorted(set(terms_of((q.text or "").encode()))) for q in batch]
        columns = {term: k for k, term in enumerate(sorted(set().union(*asked)))}
        rows = stored(query_terms(plain, columns), "query_terms")
        documents, length = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(k, 0) + 1))) for k in range(len(columns))]
        vectors = [(np.array([columns[t] for t in own], np.int64), np.array([weight[columns[t]] for t in own], np.float64)) for own in asked]
        search = lambda part, floors: best_documents(part, vectors, floors, len(columns), documents, length, hits)
        floors = [0] * len(batch)
        for q, score in search(rows.where(F.pmod(F.xxhash64("id", "n"), F.lit(FIRST_LOOK)) == 0), floors).where(F.col("rank") == hits).select("query", "score").collect():
            floors[q] = score
        names = spark.createDataFrame([(k, q.id) for k, q in enumerate(batch)], f"query int, name {queries.schema[query_id].dataType.simpleString()}")
        found = search(rows, floors).join(F.broadcast(names), "query")
        out.append(found.select(F.col("name").alias(query_id), "rank", F.col("id").alias(name), "score"))
    kinds = f"{query_id} {queries.schema[query_id].dataType.simpleString()}, rank int, {name} {docs.schema[id_col].dataType.simpleString()}, score long"
    return reduce(DataFrame.union, out, spark.createDataFrame([], kinds))
