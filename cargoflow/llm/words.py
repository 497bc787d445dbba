"""Counts of words over whole tables of texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task hands on its counts as soon as it holds so many different words.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, text: Column, words_of: Callable[[bytes], list[bytes]]) -> DataFrame:
    """How often each word stands in all texts: ``word, n``.

    ``words_of`` cuts the UTF-8 bytes of one text into words.  Each task adds
    up its own counts first, so a very frequent word costs the shuffle one row
    per task and not one per occurrence.  Null texts have no words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py() or b""))
                if len(counts) >= HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    parts = docs.select(text.cast("binary").alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))
