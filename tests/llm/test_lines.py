"""Which lines count as recurring."""

import collections
import random

from cargoflow.llm.line_templates import drop_recurring_lines


def left(spark, texts, **kwargs):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_recurring_lines(docs, **kwargs).orderBy("doc_id").collect()]


def test_short_sentences_and_number_rows_stay(spark):
    towns = ["Paris", "London", "Rome", "Oslo", "Bern"]
    texts = [f"He was born in {t}\nHe was born in {t} last year\n{i} 2{i} 3{i} 4{i}\nPage {i} of the book" for i, t in enumerate(towns)]
    assert left(spark, texts) == texts
    same = "He was born in Paris\n1 2 3 4"
    assert left(spark, [same] * 4) == [same, "", "", ""]


def test_long_passages_go_from_the_second_document_on(spark):
    passage = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    assert left(spark, [f"{passage}\nown", f"other\n{passage}"]) == [f"{passage}\nown", "other"]


def test_lines_without_spaces_are_compared(spark):
    line = "この図書館の本はすべて貸し出すことができます"
    assert left(spark, [line] * 4 + ["はい"] * 4) == [line, "", "", ""] + ["はい"] * 4


def test_short_and_long_instances_of_a_template_meet(spark):
    long_word = "図書館の本はすべて貸し出す" * 3
    lines = [f"{long_word} eins zwei drei {long_word} fünf {'x' * n} sechs sieben acht" for n in (1, 2, 120, 3)]
    assert [len(line.encode()) >= 300 for line in lines] == [False, False, True, False]
    assert left(spark, lines, min_documents=4) == [lines[0], "", "", ""]
    assert left(spark, lines[:2] + lines[3:], min_documents=4) == lines[:2] + lines[3:]
    assert left(spark, [lines[2]] * 2, passage_bytes=400) == [lines[2]] * 2


def plain_dropped(texts, least=4, depth=4):
    """Places that the template tree drops, by its rules for short lines, one after another."""
    fields = lambda t: ["*" if any(c.isdigit() for c in w) else w for w in t]
    places = [(d, p, line.split()) for d, text in enumerate(texts) for p, line in enumerate(text.split("\n"))]
    places = [(d, p, w) for d, p, w in places if len(w) >= 3 or len(" ".join(w)) >= 40]
    leaves, names = collections.defaultdict(list), collections.defaultdict(set)
    for d, p, w in places:
        leaves[len(w), tuple(fields(w)[:depth])].append((d, p, w))
    for leaf, lines in leaves.items():
        holders = collections.defaultdict(set)
        for d, _, w in lines:
            for at, token in enumerate(fields(w)):
                holders[at, token].add((d, tuple(w)))
        for d, p, w in lines:
            constants = tuple((at, t) for at, t in enumerate(fields(w)) if at >= depth and t != "*" and len(holders[at, t]) >= least)
            enough = len(constants) >= 4 and 3 * len(constants) >= 2 * (len(w) - depth)
            names[leaf, constants if enough else tuple(w)].add((d, p))
    return {(d, p) for found in names.values() if len({d for d, _ in found}) >= least for d, p in found if d != min(found)[0]}


def test_drops_what_a_plain_tree_drops(spark):
    random.seed(12)
    word = lambda: random.choice("red blue green gold grey".split())
    notice = lambda: f"Order number {random.randrange(99)} was sent to {word()} and will arrive on day {random.randrange(9)}"
    chance = lambda: "Order number 5 was " + " ".join(random.choice("abcdefgh") for _ in range(random.choice([3, 4, 8, 9])))
    texts = ["\n".join(random.choice([notice, chance, chance, word])() for _ in range(random.randrange(1, 6))) + f"\nend {i}" for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = plain_dropped(texts)
    want = {d: "\n".join(line for p, line in enumerate(t.split("\n")) if (d, p) not in gone) for d, t in enumerate(texts)}
    assert len(gone) > 50
    assert {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()} == want
