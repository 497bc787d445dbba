"""The attention model: gradients, whole probabilities, windows, and scores against plain versions."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoflow.llm import attention, language_model
from cargoflow.llm.attention import END, IDS, STRIDE
from cargoflow.llm.byte_bpe import read_ranks


@pytest.fixture(scope="module")
def vocabulary():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def trained_like(seed=0):
    rng = np.random.default_rng(seed)
    return {k: rng.normal(0, 0.3, v.shape).astype(np.float32) for k, v in attention.new_parameters().items()}


def test_windows_score_each_id_once():
    sizes = np.array([1, STRIDE, 2 * STRIDE + 3, 5])
    ids = np.arange(sizes.sum()) % END
    text, number, inputs, targets = attention.windows_of(ids, sizes)
    assert targets[targets >= 0].tolist() == ids.tolist()
    start = np.cumsum(sizes) - sizes
    for w in range(len(text)):
        for s in range(2 * STRIDE):
            at = number[w] * STRIDE + s - STRIDE
            assert inputs[w, s] == (ids[start[text[w]] + at - 1] if 0 < at < sizes[text[w]] else END)


def test_gradient_equals_differences():
    rng = np.random.default_rng(3)
    prior = attention.pair_prior(rng.random((IDS, IDS)))
    _, *windows = attention.windows_of(rng.integers(0, END, 150), np.array([70, 3, 77]))
    p = trained_like()
    mean = lambda q: attention.run_windows(q, prior, *windows).sum(dtype=float) / 150
    _, gradient = attention.run_windows(p, prior, *windows, learn=True)
    for name, g in gradient.items():
        way = g / np.linalg.norm(g)
        up, down = ({**p, name: p[name] + np.float32(e) * way} for e in (0.01, -0.01))
        assert (mean(down) - mean(up)) / 0.02 == pytest.approx(np.linalg.norm(g), rel=0.03), name


def test_probabilities_of_all_next_ids_sum_to_one():
    prior, p = attention.pair_prior(np.random.default_rng(4).random((IDS, IDS)) * 9), trained_like(1)
    texts = np.column_stack([np.full(IDS, 7), np.full(IDS, 300), np.arange(IDS)]).ravel()
    _, *windows = attention.windows_of(texts, np.full(IDS, 3))
    assert np.exp(attention.run_windows(p, prior, *windows)[:, 2].astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_pieces_give_back_the_words(vocabulary):
    pieces = language_model.Pieces(vocabulary[:END])
    words = ["the", "thé", "x" * 100, "東京", "the", " ", "a\u0000b", "<|endoftext|>"]
    for part in (words, words[::-1]):
        ids, sizes = pieces.of(pieces.numbers([w.encode() for w in part]))
        cut = np.split(ids, np.cumsum(sizes)[:-1])
        assert [b"".join(vocabulary[i] for i in c).decode() for c in cut] == [" " + w for w in part]


def test_common_words_keep_their_numbers(vocabulary, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 3)
    pieces = language_model.Pieces(vocabulary[:END], [b"the", b"of"])
    for words in ([b"of", b"one", b"two"], [b"three", b"the"], [b"the", b"four", b"of"]):
        numbers = pieces.numbers(words)
        assert [n for w, n in zip(words, numbers) if w in (b"the", b"of")] == [(b"the", b"of").index(w) for w in words if w in (b"the", b"of")]
        assert all(n >= 2 for w, n in zip(words, numbers) if w not in (b"the", b"of"))


def test_most_frequent_words_go_to_every_task_up_to_a_limit(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 4)
    words = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 2), ("e", 2), ("f", 1)], "word string, n long")
    assert sorted(r.word for r in language_model.frequent_words(words, 28).collect()) == ["a", "b", "c"]


def test_scores_against_plain_counts(spark, vocabulary, monkeypatch):
    # Only words that make up a fifth of all go to every task, so both ways of counting are used.
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 0.2)
    texts = {1: "One two one", 2: "two  THREE\tÉté été", 3: None, 4: "", 5: "one unseen word", 6: "one " * 3000, 7: " \n"}
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, words string, row long")
    training = F.when(F.col("doc_id") != 7, F.col("doc_id") != 5)
    rows = {r.doc_id: r for r in language_model.language_model_scores(docs, training, vocabulary).collect()}
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if k not in (5, 7) for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for k, t in tokens.items():
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k in (5, 7), len(t), sum(counts[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert r.score < 0 and math.isfinite(r.score)
    assert rows[3].score == rows[4].score == rows[7].score


def test_learns_what_follows(spark, vocabulary):
    rows = [(i, " ".join(f"{'red green' if i % 2 else 'blue white'}" for _ in range(120))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2, "doc_id")
    scores = language_model.language_model_scores(docs, F.col("doc_id") % 7 != 2, vocabulary)
    base, score = scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.5 * base


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert language_model.language_model_scores(docs, F.lit(True), vocabulary).count() == 0


def test_every_training_text_is_learned_from(spark):
    # All ids of a text lie in an output group of its own, so only that text can teach the group's members.
    rows = [(k, True, np.full(40, 32 * k, np.uint16).tobytes()) for k in range(31)]
    texts = spark.createDataFrame(rows, "row long, training boolean, ids binary")
    p = language_model.train(texts, attention.pair_prior(np.zeros((IDS, IDS))), least_windows=1, rounds=4)
    assert all(p["member"][k].any() for k in range(31))
