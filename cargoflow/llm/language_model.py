"""Language-model scores of documents by causal self-attention over subword ids."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cargoflow.llm import attention
from cargoflow.llm.attention import END, IDS
from cargoflow.llm.storage import stored
from cargoflow.llm.words import count_words

# Words with at least this share of all training words, and no more than so many, go to every task; counts of others are joined.
FREQUENT_SHARE = 1e-7
FREQUENT_WORDS = 300_000
# Words that are cut into pieces at once, and words that a task remembers the pieces of.
WORDS_AT_ONCE = 300_000
KNOWN_WORDS = 500_000
WINDOWS_AT_ONCE = 256
# Windows of one gradient in small tables, and gradients that a task takes before parameters are averaged.
BATCH = 64
STEPS = 200


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.lower().split()


class Pieces:
    """Subword ids of words: byte-level BPE by the pieces of the lowest ranks, each word with a space before it.

    The words in ``common`` are never forgotten; their numbers are their places there.
    """

    def __init__(self, pieces: list[bytes], common: list[bytes] = ()):
        known = {piece: rank for rank, piece in enumerate(pieces)}
        self.encoding = tiktoken.Encoding("pieces", pat_str=" [^ ]{0,31}|[^ ]{1,32}", mergeable_ranks=known, special_tokens={})
        self.starts = np.zeros(IDS, bool)
        self.starts[[rank for piece, rank in known.items() if piece[:1] == b" "]] = True
        self.common = common
        self.forget()

    def forget(self) -> None:
        self.at: dict[bytes, int] = {}
        self.ids, self.ends = np.empty(0, np.uint16), np.zeros(1, np.int64)
        if self.common:
            self.add(self.common)

    def add(self, new: list[bytes]) -> None:
        ids = np.array(self.encoding.encode_ordinary(b" ".join([b"", *new]).decode()), np.uint16)
        begins = np.flatnonzero(self.starts[ids])
        self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
        self.ends = np.r_[self.ends, len(self.ids) + np.r_[begins[1:], len(ids)]]
        self.ids = np.r_[self.ids, ids]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word among those remembered; ``of`` has the pieces by number."""
        if len(self.at) > max(KNOWN_WORDS, len(self.common)):
            self.forget()
        found = np.fromiter(map(self.at.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = [words[k] for k in missing.tolist()]
            self.add(list(dict.fromkeys(new)))
            found[missing] = np.fromiter(map(self.at.__getitem__, new), np.int64, len(new))
        return found

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words one after another, and how many each word has."""
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        shift = np.repeat(self.ends[numbers] - np.cumsum(sizes) + sizes, sizes)
        return self.ids[shift + np.arange(len(shift))], sizes


def pair_counts(words: DataFrame, vocabulary: list[bytes], texts: int) -> np.ndarray:
    """How often each id follows another, from ``words(word, n)`` alone: within words as counted, between words by chance."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, pairs = Pieces(vocabulary), np.zeros(IDS * IDS)
        for batch in batches:
            pieces.forget()
            n = batch.column(1).to_numpy()
            ids, sizes = pieces.of(pieces.numbers(batch.column(0).cast(pa.binary()).to_pylist()))
            ids, weight, last = ids.astype(np.int64), np.repeat(n, sizes), np.cumsum(sizes) - 1
            inner = np.ones(len(ids), bool)
            inner[last] = False
            follows = np.flatnonzero(inner)
            pairs += np.bincount(ids[follows] * IDS + ids[follows + 1], weight[follows], IDS * IDS)
            # A word's first piece after the end mark, and the end mark after its last, count the words by their ends.
            pairs += np.bincount(END * IDS + ids[last - sizes + 1], n, IDS * IDS) + np.bincount(ids[last] * IDS + END, n, IDS * IDS)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    rows = words.select("word", "n").mapInArrow(counted, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(IDS * IDS)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    pairs = pairs.reshape(IDS, IDS)
    first, last = pairs[END].copy(), pairs[:, END].copy()
    total = first.sum() + texts
    if total:
        pairs[:, END] = last * texts / total
        pairs[:END] += np.outer(last[:END], first) / total
    return pairs


def frequent_words(words: DataFrame, found: int) -> DataFrame:
    """The words of ``words(word, n)``, ``found`` with repeats, that every task knows."""
    sizes = words.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    few = sizes["n"][sizes["count"].cumsum() <= FREQUENT_WORDS]
    return words.where(F.col("n") >= max(found * FREQUENT_SHARE, few.min() if len(few) else found + 1))


def encoded_texts(docs: DataFrame, vocabulary: list[bytes], frequent: list[bytes], logs: np.ndarray) -> DataFrame:
    """``docs(id, training, text)`` as subword ids with a ``row`` number, and the part of the base score that frequent words give.

    ``logs`` has the base score of each of the ``frequent`` words.  ``rare``
    holds the other words, repeats included.
    """

    id_type = to_arrow_type(docs.schema["id"].dataType)

    shared = docs.sparkSession.sparkContext.broadcast((frequent, logs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs = shared.value
        pieces = Pieces(vocabulary, frequent)

        def rows(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            flat, counts = list(chain.from_iterable(texts)), [len(t) for t in texts]
            numbers = pieces.numbers(flat)
            ids, sizes = pieces.of(numbers)
            ends = np.cumsum([0, *counts])
            cuts = np.r_[0, np.cumsum(sizes)][ends]
            known = numbers < len(frequent)
            base = np.bincount(np.repeat(np.arange(len(texts)), counts)[known], logs[numbers[known]], len(texts))
            others = np.flatnonzero(~known)
            rare = pa.array([flat[k] for k in others.tolist()], pa.binary()).cast(pa.string())
            out = [*zip(*keys), counts, [np.append(ids[a:b], np.uint16(END)).tobytes() for a, b in zip(cuts, cuts[1:])], base]
            kinds = [pa.int64(), id_type, pa.bool_(), pa.int64(), pa.binary(), pa.float64()]
            arrays = [pa.array(values, kind) for values, kind in zip(out, kinds)]
            arrays.append(pa.ListArray.from_arrays(np.searchsorted(others, ends).astype(np.int32), rare))
            return pa.RecordBatch.from_arrays(arrays, ["row", "id", "training", "words", "ids", "base", "rare"])

        for batch in batches:
            keys, texts, held = [], [], 0
            for row, name, training, text in zip(*batch.columns):
                keys.append((row.as_py(), name.as_py(), training.as_py()))
                texts.append(words_of(text.as_py() or b""))
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    yield rows(keys, texts)
                    keys, texts, held = [], [], 0
            if keys:
                yield rows(keys, texts)

    plain = docs.select(F.monotonically_increasing_id(), "id", "training", F.col("text").cast("binary"))
    return plain.mapInArrow(cut, f"row long, id {docs.schema['id'].dataType.simpleString()}, training boolean, words long, ids binary, base double, rare array<string>")


def _few_texts(batches: Iterator[pa.RecordBatch], texts: int = 128) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: windows take about twenty times the room of their texts."""
    return (batch.slice(at, texts) for batch in batches for at in range(0, batch.num_rows, texts))


def _windows(batch: pa.RecordBatch):
    ids = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column("ids")]
    return attention.windows_of(np.concatenate(ids).astype(np.int64), np.array([len(x) for x in ids]))


def _mixed_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[np.ndarray]]:
    """All windows of the texts, ``size`` at a time and fewer at the end, those of neighbouring texts mixed."""
    rest, rng = None, np.random.default_rng(1)
    for batch in _few_texts(batches):
        _, *windows = _windows(batch)
        order = rng.permutation(len(windows[0]))
        new = [x[order] for x in windows]
        rest = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
        whole = len(rest[0]) // size * size
        yield from ([x[at:at + size] for x in rest] for at in range(0, whole, size))
        rest = [x[whole:] for x in rest]
    if rest and len(rest[0]):
        yield rest


def train(texts: DataFrame, prior: tuple, least_windows: int, rounds: int, rate: float = 0.01) -> attention.Parameters:
    """Parameters learned from every window of all training texts.

    The texts are dealt over the rounds, so each is learned from once.  Where
    there are under ``least_windows`` windows, texts take part in more rounds,
    in small tables in all of them.

    In each round every task starts from the common parameters, learns from
    its own texts, and the results are averaged with the
    steps as weights.  Averages are formed in a tree of tasks, so one set of
    parameters reaches the driver, whatever the number of texts.
    """
    texts = texts.where("training").select("row", "ids")
    windows = (texts.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // (2 * attention.STRIDE)
    apart = max(1, min(rounds, windows * rounds // least_windows))
    size = apart * BATCH
    texts = texts.coalesce(max(1, windows // (apart * size * STEPS)))
    spark = texts.sparkSession
    shared_prior = spark.sparkContext.broadcast(prior)
    p = attention.new_parameters()
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(p)

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, moments, steps = {k: v.copy() for k, v in shared.value.items()}, {}, 0
            for windows in _mixed_windows(batches, size):
                steps += 1
                _, gradient = attention.run_windows(own, shared_prior.value, *windows, learn=True)
                attention.descend(own, moments, gradient, steps, rate * (1 - turn / rounds))
            if steps:
                flat = np.concatenate([v.ravel() for v in own.values()]).astype(np.float64) * steps
                yield pa.RecordBatch.from_arrays([pa.array([np.append(flat, steps).tobytes()])], ["sums"])

        dealt = texts.where(F.col("row") % apart == turn * apart // rounds)
        results = dealt.mapInArrow(learned, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
        total = results.union(spark.sparkContext.parallelize([np.zeros(sum(v.size for v in p.values()) + 1)], 1)).treeReduce(np.add)
        if total[-1]:
            mean = np.split(total[:-1] / total[-1], np.cumsum([v.size for v in p.values()])[:-1])
            p = {k: m.reshape(v.shape).astype(np.float32) for (k, v), m in zip(p.items(), mean)}
    return p


def scored_texts(texts: DataFrame, p: attention.Parameters, prior: tuple) -> DataFrame:
    """``row, score``: log10 probability of every text; each id is scored once, with at least a stride of context if there is one."""
    shared = texts.sparkSession.sparkContext.broadcast((p, prior))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            text, *windows = _windows(batch)
            sums = np.zeros(batch.num_rows)
            for k in range(0, len(text), WINDOWS_AT_ONCE):
                part = slice(k, k + WINDOWS_AT_ONCE)
                logs = attention.run_windows(*shared.value, *(x[part] for x in windows))
                sums += np.bincount(text[part], logs.sum(axis=1, dtype=np.float64), len(sums))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums / np.log(10))], ["row", "score"])

    return texts.select("row", "ids").mapInArrow(scored, "row long, score double")


def language_model_scores(
    docs: DataFrame, training: Column, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text", least_windows: int = 200_000, rounds: int = 4
) -> DataFrame:
    """Score of every text by a model that learns from the rows where ``training`` holds.

    The model's prior, which subword follows which, comes from the counts of
    all words of all training texts.  On top of it, a causal self-attention
    layer learns from every window of all of these texts, from those of small
    tables up to ``rounds`` times.  ``vocabulary`` lists the tokens of a byte-level BPE by
    rank; the first 1,023 are used.

    Returns, per row of ``docs``: the id column, ``held_out`` (not training),
    ``n_tokens`` (words and one end), ``n_known`` (those that occur in the
    training texts), ``train_tokens``, ``base_score`` (log10 probability by
    word counts with add-one smoothing) and ``score`` (by the model).

    A null text counts as empty, so it is just an end; a null in ``training``
    holds the row out.  Rows that repeat an id are scored one by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    learn = rows.where("training")
    words = stored(count_words(learn, F.col("text"), words_of), "model_words")
    found, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = learn.count()
    tokens, kinds = found + ends, distinct + bool(ends)
    chance = lambda n: F.log10((n + 1) / F.lit(float(tokens + kinds + 1)))

    frequent = frequent_words(words, found).select("word", chance(F.col("n")).alias("log")).toPandas()
    vocabulary = vocabulary[:END]
    texts = stored(encoded_texts(rows, vocabulary, [w.encode() for w in frequent["word"]], frequent["log"].to_numpy(np.float64)), "model_texts")

    prior = attention.pair_prior(pair_counts(words, vocabulary, ends))
    scores = stored(scored_texts(texts, train(texts, prior, least_windows, rounds), prior), "model_scores")

    rare = texts.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rest = rare.groupBy("row").agg(F.sum(chance(F.coalesce("n", F.lit(0)))).alias("rest"), F.count_if(F.col("n").isNull()).alias("unknown"))
    nothing = F.lit(0)
    return (
        texts.select("row", "id", "training", "words", "base").join(scores, "row").join(rest, "row", "left")
        .select(
            F.col("id").alias(id_col), (~F.col("training")).alias("held_out"), (F.col("words") + 1).alias("n_tokens"),
            (F.col("words") - F.coalesce("unknown", nothing) + int(bool(ends))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rest", nothing) + chance(F.lit(ends))).alias("base_score"), "score",
        )
    )
