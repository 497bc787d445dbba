"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from cargoflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, min_letters=6, min_count=5, min_ratio=5):
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    n = {w: c for w, c in counts.items() if len(w) >= min_letters and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= min_ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n[w], len(near[w]), form[w], n.get(form[w]), root))
    return rows


def variants(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    rows = [tuple(r) for r in spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_comparison_of_all_pairs(spark):
    random.seed(11)
    words = ["".join(random.choices("abé", k=random.randrange(5, 10))) for _ in range(260)]
    words += ["a" * k for k in range(5, 14)] + ["Straße", "Straßen", "STRAßE", "École", "Écoles", "écoles", "x" * 3000, "x" * 2999 + "y"]
    texts = [None, "", "...", "12 34"]
    for w in words:
        texts += [f"{w},{w.upper() if w.isascii() else w} {w}"] * random.choice([1, 2, 2, 3, 12, 70])
    assert variants(spark, texts) == expected(texts)


def test_forms_lead_to_the_most_frequent_word(spark):
    texts = ["colour " * 625, "colours " * 125, "coloursz " * 25, "koloursz " * 5, "colouur"]
    found = {r[0]: r[3:] for r in variants(spark, texts)}
    assert found["koloursz"] == ("coloursz", 25, "colour") and found["colour"] == (None, None, "colour")
    assert variants(spark, texts) == expected(texts)


def test_no_texts(spark):
    assert variants(spark, []) == set() and variants(spark, [None, ""]) == set()


def test_only_latin_letters_make_words():
    text = "Ünder×way naïve東京abc K9 ＡＢ\u0085x Zürich—ok ÿ"
    assert [w.decode() for w in letter_runs(text.encode())] == ["Ünder×way", "naïve", "abc", "k", "x", "zürich", "ok", "ÿ"]
