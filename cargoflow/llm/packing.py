"""Packing of tokenized documents into fixed-size training sequences by multiway differencing."""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from unicodedata import normalize

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoflow.llm.byte_bpe import byte_letters
from cargoflow.llm.storage import free_name, stored

# Distinct words, and distinct pre-tokens, that a worker remembers; beyond it, it starts anew.
REMEMBERED = 500_000


class UnusualText(Exception):
    """A text with characters on whose class Unicode versions differ."""


class PreTokens(dict):
    """Packed ids (little-endian, 32 bits) by pre-token, found when first asked for."""

    def __init__(self, merge):
        self.merge, self.letters = merge, byte_letters()

    def __missing__(self, token: str) -> bytes:
        if not token.isprintable():
            raise UnusualText
        ids = [t.id for t in self.merge(token.encode().decode("latin-1").translate(self.letters))]
        packed = self[token] = np.array(ids, "<u4").tobytes()
        return packed


class Words(dict):
    """Packed ids by word, for BPE tokenizers that normalise by NFC and lower case, drop white space and split by one pattern.

    No merge crosses a pre-token, so each needs encoding only once.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, rules = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        # Special tokens, and signs that only Python takes for white space.
        self.special = [t["content"] for t in rules["added_tokens"]] + list("\x1c\x1d\x1e\x1f")
        self.split = regex.compile(next(t["pattern"]["Regex"] for t in rules["pre_tokenizer"]["pretokenizers"] if t["type"] == "Split")).findall
        self.parts = PreTokens(self.tokenizer.model.tokenize)

    def __missing__(self, word: str) -> bytes:
        packed = self[word] = b"".join([self.parts[t] for t in self.split(word)])
        return packed

    def encode(self, text: str) -> bytes:
        for known in (self, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        # Special tokens stand before all rules, and a final sigma has two small forms: left to the library.
        if "\u03a3" not in text and not any(t in text for t in self.special):
            try:
                return b"".join(map(self.__getitem__, normalize("NFC", text).lower().split()))
            except UnusualText:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> Words:
    return Words(tokenizer_json)


def cuts(tokens: int, capacity: int, piece: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full sequences first, then equal parts of at most ``piece`` tokens."""
    full = tokens // capacity
    spans = [(i * capacity, capacity) for i in range(full)]
    at, left = full * capacity, tokens % capacity
    parts = -(-left // piece)
    for i in range(parts):
        length = left // parts + (i < left % parts)
        spans.append((at, length))
        at += length
    return spans


def token_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096, piece: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut it into pieces for packing.

    ``tokenizer_json`` is the content of a tokenizers file.  Returns the id
    column, ``start``, ``length``, ``ids`` (packed little-endian unsigned
    32-bit integers), ``ids_crc32`` of these bytes and ``doc_tokens``.  A null
    text is empty: it has the end token alone.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField("id", id_type), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")), T.StructField("ids", T.BinaryType())]
    )
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _words(tokenizer_json)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = words.encode(text or "") + end
                total = len(ids) // 4
                for start, length in cuts(total, capacity, piece):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((key, start, length, zlib.crc32(part), total, part))
            yield pd.DataFrame(rows, columns=schema.names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def difference(lengths: list[int], ways: int) -> list[list[int]]:
    """Karmarkar-Karp differencing: indices of ``lengths`` in ``ways`` parts of nearly equal sums.

    Starts with one partition per item.  The two partitions of widest spread
    merge again and again, the largest part of one with the smallest of the
    other, so that their imbalances cancel out.
    """
    ties = count()
    # A partition is a list of (sum, members), largest first; members nest as pairs until the end.
    heap = [(-n, next(ties), [(n, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = len(a) + len(b) - ways  # parts that must share; the others stand beside empty ones
        if both <= 0:
            merged = a + b
        else:
            shared = [(x + y, (i, j)) for (x, i), (y, j) in zip(a[len(a) - both :], reversed(b[len(b) - both :]))]
            merged = a[: len(a) - both] + shared + b[: len(b) - both]
        merged.sort(key=lambda part: -part[0])
        least = merged[-1][0] if len(merged) == ways else 0
        heapq.heappush(heap, (least - merged[0][0], next(ties), merged))
    return [_flat(members) for _, members in heap[0][2]] if heap else []


def _flat(members) -> list[int]:
    found, todo = [], [members]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo.extend(x)
        else:
            found.append(x)
    return found


def windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``: as few as the total allows, one more whenever one overflows."""
    ways = max(1, -(-sum(lengths) // capacity))
    while True:
        parts = difference(lengths, ways)
        if all(sum(lengths[i] for i in part) <= capacity for part in parts):
            return parts
        ways += 1


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 512) -> DataFrame:
    """Put every row of ``pieces`` (with a ``length`` of at most ``capacity``) into a sequence.

    Adds ``sequence_id`` and ``offset``, the tokens before the piece in its
    sequence.  A piece that fills a sequence has it alone.  The others are
    dealt at random into groups of about ``group_rows``, each packed by itself
    in one small task, so neither memory nor the time per row grows with the
    table; a group leaves less than one sequence's worth of space unused when
    its windows come out even.
    """
    pieces = stored(pieces, "pieces")
    group, ids = free_name(pieces, "pack_group"), ["sequence_id", "offset"]
    partial = F.col("length") < capacity
    rows = pieces.where(partial).count()
    groups = max(1, -(-rows // group_rows))
    key = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    schema = T.StructType([*pieces.schema.fields, *(T.StructField(c, T.LongType()) for c in ids)])

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows.pop(group).iloc[0])
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, part in enumerate(windows(lengths, capacity)):
            at = 0
            for i in sorted(part):
                sequence[i], offset[i] = k, at
                at += lengths[i]
        return rows.assign(sequence_id=(number << 24) + sequence, offset=offset)

    shared = pieces.where(partial).withColumn(group, key).groupBy(group).applyInPandas(fill, schema)
    alone = pieces.where(~partial).withColumns(
        {"sequence_id": (groups << 24) + F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    return shared.unionByName(alone)
