"""Spelling variants: words one edit apart, found by walking a trie kept as a table of edges."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.llm.storage import stored
from cargoflow.llm.words import count_words

# In UTF-8, the characters from À to ÿ start with the byte C3; these are all others beyond ASCII.
OTHER_CHARACTERS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
# ASCII letters in lower case, other ASCII characters as spaces, further bytes as they are.
LETTERS_ONLY = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def letter_runs(text: bytes) -> list[bytes]:
    """Maximal runs of Latin letters; only A to Z are lower-cased."""
    return OTHER_CHARACTERS.sub(b" ", text).translate(LETTERS_ONLY).split()


def common_prefix(a: Column, b: Column) -> Column:
    """Longest common prefix of two words."""
    return F.regexp_extract(F.concat(a, F.lit("\n"), b), r"^(.*).*\n\1", 1)


def trie_edges(entries: DataFrame, stem: int) -> DataFrame:
    """Edges ``backward, node, label, child, is_word, follow`` of the compressed tries of ``entries(backward, entry)``.

    A node is named by the letters that lead to it: the first ``stem`` letters
    of an entry, every place where entries part, and the entries themselves.
    In sorted order, these are the common prefixes of neighbours, and a node's
    parent is what it shares with the node before it.  So no level is built
    from the one above, and a word of any length adds two nodes at most.
    ``follow`` holds the letters that continue after the child.
    """
    def neighbours(name: str) -> Column:
        order = Window.partitionBy("backward", F.substring(name, 1, stem)).orderBy(name)
        return common_prefix(F.col(name), F.lag(name).over(order))

    parting = entries.select("backward", neighbours("entry").alias("node")).where(F.length("node") >= stem)
    stems = entries.select("backward", F.substring("entry", 1, stem).alias("node"))
    named = [parting.withColumn("is_word", F.lit(False)), stems.withColumn("is_word", F.lit(False)), entries.select("backward", F.col("entry").alias("node"), F.lit(True).alias("is_word"))]
    nodes = reduce(DataFrame.unionByName, named).groupBy("backward", "node").agg(F.max("is_word").alias("is_word"))
    linked = nodes.select("backward", neighbours("node").alias("parent"), F.col("node").alias("child"), "is_word").where("parent is not null")
    edges = stored(linked.withColumn("label", F.expr("substring(child, length(parent) + 1)")), "trie_links")
    follow = edges.groupBy("backward", F.col("parent").alias("child")).agg(F.array_join(F.collect_set(F.substring("label", 1, 1)), "").alias("follow"))
    return edges.join(follow, ["backward", "child"], "left").select(
        "backward", F.col("parent").alias("node"), "label", "child", "is_word", F.coalesce("follow", F.lit("")).alias("follow")
    )


def one_edit_pairs(words: DataFrame, min_letters: int) -> DataFrame:
    """All pairs ``word, near`` of distinct ``words(word)`` that differ by one inserted, deleted or replaced letter.

    The frontier holds states (word, place in it, trie node, edits) and moves
    down one level of edges per join.  An edit lies either in the second half
    of a word or, read backwards, in the second half of that; so each word
    walks two tries, in each of which its first half must match as it is.
    That keeps states away from the crowded top of the trie.  A state whose
    next letter doesn't follow its node ends at once.  Deletions are searched,
    insertions are the same pairs the other way round.

    Words must have ``min_letters`` letters (two or more) at least.
    """
    stem = min_letters // 2
    entries = words.select(F.lit(False).alias("backward"), F.col("word").alias("entry"), "word").union(
        words.select(F.lit(True), F.reverse("word"), "word")
    )
    edges = stored(trie_edges(entries.select("backward", "entry"), stem), "trie_edges")

    size = F.length("word")
    firm = F.when(F.col("backward"), size - F.floor(size / 2)).otherwise(F.floor(size / 2))
    states = entries.select(
        "word", "backward", F.substring("entry", 1, stem).alias("node"), F.expr(f"substring(entry, {stem + 1})").alias("rest"),
        (firm - stem).cast("int").alias("firm"), F.lit(0).alias("edits"),
    )

    label, rest, used = F.col("label"), F.col("rest"), F.length("label")

    def step(more: int) -> Column:
        """The state after ``used + more`` letters of the word have been laid against the label."""
        part = F.substring(rest, F.lit(1), used + more)
        cost = F.levenshtein(part, label, 1) if more == 0 else F.when((F.length(rest) > used) & (F.col("firm") <= used), F.levenshtein(part, label, 1))
        return F.struct(cost.alias("cost"), F.substring(rest, used + more + 1, F.length(rest)).alias("rest"))

    exact = F.struct(F.lit(0).alias("cost"), F.substring(rest, used + 1, F.length(rest)).alias("rest"))
    matches = F.when(F.col("edits") == 1, F.startswith(rest, label)).otherwise(
        F.startswith(rest, F.substring(label, F.lit(1), F.greatest("firm", F.lit(0))))
    )
    found = []
    while True:
        moved = states.join(edges, ["backward", "node"]).where(matches).select(
            "word", "backward", F.col("child").alias("node"), "is_word", "follow", (F.col("firm") - used).alias("firm"), "edits",
            F.explode(F.when(F.col("edits") == 1, F.array(exact)).otherwise(F.array(step(0), step(1)))).alias("s"),
        ).where("s.cost >= 0").select("word", "backward", "node", "is_word", "follow", "firm", (F.col("edits") + F.col("s.cost")).alias("edits"), "s.rest")
        ended = "edits = 1 and rest = '' and is_word"
        goes_on = "rest != '' and follow != '' and (edits = 0 or contains(follow, left(rest, 1)))"
        level = stored(moved.where(f"({ended}) or ({goes_on})").drop("follow"), "trie_states")
        found.append(level.where(ended).select("word", F.when(F.col("backward"), F.reverse("node")).otherwise(F.col("node")).alias("near")))
        states = level.where("rest != ''").drop("is_word")
        if states.isEmpty():
            break
    one_way = reduce(DataFrame.union, found)
    return one_way.union(one_way.select("near", "word")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word of ``forms(word, form)`` whose form isn't null.

    Every round doubles the distance looked ahead.  Forms must not run in a circle.
    """
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "form_links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form_links")
        links = further.drop("moved")
        if further.where("moved").isEmpty():
            return links


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Frequent words of all texts, each with the word that it probably misspells.

    Words are the runs of Latin letters with at least ``min_letters`` letters
    and ``min_count`` occurrences.  Returns ``word, n, n_near, form, form_n,
    root``: occurrences; the number of words one edit away; the most frequent
    of these (of equals, the first in code-point order) if it occurs at least
    ``min_ratio`` (two or more) times as often as the word, else null, with
    its occurrences; and the word at the end of the chain of forms, the word
    itself if it has none.

    Null and empty texts have no words; an empty table gives no rows.  Other
    columns of ``docs`` aren't read.
    """
    counted = count_words(docs, F.col(text_col), letter_runs)
    words = stored(counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "spelling_words")
    pairs = one_edit_pairs(words.select("word"), min_letters)
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("form")))
    near = pairs.join(words.withColumnRenamed("word", "near"), "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    likely = -F.col("best.n") >= min_ratio * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, F.col("best.form")).alias("form"), F.when(likely, -F.col("best.n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    return forms.join(follow_forms(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
