"""Line dedup by a log-template tree: lines that recur across documents but for variable fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.columns import document_key, let
from cargoflow.llm.storage import free_name, stored

# A token with a digit is a variable field from the start, as in logs.
FIELD = "*"
DEPTH = 4
# Constant words beyond the leading tokens that a template needs at least.
ENOUGH_WORDS = 4
# A line of so many bytes is long enough to tell, also in scripts without spaces.
TELLING_BYTES = 40


def tokens_of(line: Column) -> Column:
    """Tokens of a line, separated by white space, those with a digit as ``*``."""
    fields = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ \t-\r0-9]*+[0-9][^ \t-\r]*+", FIELD)).otherwise(line)
    return F.array_remove(F.split(fields, r"[ \t-\r]+"), "")


def line_name(line: Column, tokens: Column) -> Column:
    """Hash of a line's text but for its white space; digits count."""
    return F.when(line.rlike("[0-9]"), F.xxhash64(F.array_remove(F.split(line, r"[ \t-\r]+"), ""))).otherwise(F.xxhash64(tokens))


def is_passage(line: Column, tokens: Column, passage_tokens: int, passage_bytes: int) -> Column:
    """Whether a line is long by its tokens or, in scripts without spaces, by its bytes."""
    size = F.octet_length(line)
    return (F.size(tokens) >= passage_tokens) | ((size >= passage_bytes) & (size >= 30 * F.size(tokens)))


def tree_leaf(tokens: Column, depth: int = DEPTH) -> Column:
    """Leaf of the fixed-depth tree: the token count, then the first ``depth`` tokens."""
    return F.xxhash64(F.size(tokens), F.slice(tokens, 1, depth))


def recurring_lines(
    docs: DataFrame, id_col: str, text_col: str, min_documents: int, min_tokens: int, passage_tokens: int, passage_bytes: int, depth: int = DEPTH
) -> DataFrame:
    """Places ``doc, part`` of lines whose template stands in ``min_documents`` documents or more, but for its first one.

    A document in which the line is a long passage weighs half of
    ``min_documents``, so two of them are enough.  Short and long instances of
    one template meet in the same leaf and add up.

    Lines meet in a leaf of the tree by token count and leading tokens.  There,
    a token that at least ``min_documents`` documents have at its position is a
    constant, and any other is a variable field.  The leading tokens are equal
    in a leaf anyway and ``*`` says nothing, so neither counts.  The constants
    are the line's template if they are ``ENOUGH_WORDS`` and two thirds of the
    other tokens at least; else only lines of equal text are the same.

    Each distinct line of a leaf counts once with its number of documents, so
    copies cost no more than one.  Leaves of too few documents leave early,
    before any line is cut into rows of tokens.
    """
    def place(line: Column, part: Column) -> Column:
        weight = lambda t: F.when(is_passage(line, t, passage_tokens, passage_bytes), (min_documents + 1) // 2).otherwise(1)
        names = lambda t: F.struct(
            part.alias("part"), tree_leaf(t, depth).alias("leaf"), line_name(line, t).alias("line"), F.size(t).alias("n"), weight(t).alias("weight"), line.alias("text")
        )
        return let(tokens_of(line), names)

    lines = F.explode(F.transform(F.split(text_col, "\n"), place))
    placed = docs.select(document_key(id_col, text_col).alias("doc"), lines.alias("l")).select("doc", "l.*").where((F.col("n") >= min_tokens) | (F.octet_length("text") >= TELLING_BYTES))
    written = stored(placed, "line_places")
    places = written.drop("text")
    # Weighed documents of each distinct line, then of each leaf; a leaf can't have more of them than its lines together.
    counts = places.groupBy("leaf", "line", "n", "doc").agg(F.max("weight").alias("weight")).groupBy("leaf", "line", "n").agg(F.sum("weight").alias("documents"))
    recurs = F.sum("documents") >= min_documents
    enough = counts.groupBy("leaf").agg(recurs.alias("recurs")).where("recurs").select("leaf")
    known = stored(counts.join(enough, "leaf", "left_semi"), "leaf_lines")

    # A lone line is its own template, and so is one too short for enough constants; only other leaves need their tokens.
    several = stored(known.where(F.col("n") >= depth + ENOUGH_WORDS).groupBy("leaf").count().where("count > 1").select("leaf"), "wide_leaves")
    lines = known.join(several, "leaf", "left_semi").select("leaf", "line", "n", "documents")
    texts = stored(
        written.join(several, "leaf", "left_semi").groupBy("leaf", "line").agg(F.first("text").alias("text")).join(lines, ["leaf", "line"]),
        "leaf_texts",
    ).withColumn("tokens", F.slice(tokens_of(F.col("text")), depth + 1, 1 << 30)).drop("text")
    # Of a template's other tokens, two thirds are constants.  So one of the first third and one more is, and most
    # leaves, in which lines meet by chance, go after a look at these few.
    few = F.slice("tokens", 1, F.floor((F.col("n") - depth) / 3).cast("int") + 1)
    probes = texts.select("leaf", "documents", F.posexplode(few).alias("at", "token")).where(F.col("token") != FIELD)
    shared = probes.groupBy("leaf", F.xxhash64("at", "token").alias("probe")).agg(recurs.alias("recurs")).where("recurs")
    promising = shared.select("leaf").distinct()
    fields = stored(
        texts.join(promising, "leaf", "left_semi")
        .select("leaf", "line", "documents", F.posexplode("tokens").alias("at", "token"))
        .where(F.col("token") != FIELD)
        .withColumn("token", F.xxhash64("token")),
        "leaf_tokens",
    )
    constant = fields.groupBy("leaf", "at", "token").agg(recurs.alias("recurs")).where("recurs").drop("recurs")
    # The sum of the hashes of (position, constant) names the template, whatever their order.
    named = (
        fields.join(constant, ["leaf", "at", "token"])
        .groupBy("leaf", "line")
        .agg(F.sum(F.xxhash64("at", "token").cast("decimal(20,0)")).alias("template"), F.count(F.lit(1)).alias("constants"))
    )
    own = F.col("line").cast("decimal(30,0)")
    enough_words = (F.col("constants") >= ENOUGH_WORDS) & (3 * F.col("constants") >= 2 * (F.col("n") - depth))
    templates = known.join(named, ["leaf", "line"], "left").select(
        "leaf", "line", F.when(enough_words, F.col("template")).otherwise(own).alias("template")
    )
    found = stored(places.join(templates, ["leaf", "line"]).select("doc", "part", "leaf", "weight", "template"), "line_templates")
    recurring = (
        found.groupBy("leaf", "template", "doc").agg(F.max("weight").alias("weight"))
        .groupBy("leaf", "template")
        .agg(F.sum("weight").alias("documents"), F.min("doc").alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    return found.join(recurring, ["leaf", "template"]).where(F.col("doc") != F.col("first")).select("doc", "part")


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 4,
    min_tokens: int = 3,
    passage_tokens: int = 50,
    passage_bytes: int = 300,
) -> DataFrame:
    """``docs`` without lines that recur across documents; adds ``n_lines`` and ``n_dropped_lines``.

    A template that ``min_documents`` documents share stays in the one with the
    smallest id and goes from all others.  A long passage doesn't recur by
    chance, so two documents are enough for lines of ``passage_tokens`` tokens
    or, in scripts without spaces, ``passage_bytes`` bytes.  Lines of fewer than ``min_tokens`` tokens and ``TELLING_BYTES``
    bytes are too short to tell and stay.  Rows stay even if no line is left;
    a null text stays null and has no lines.  Rows that repeat both id and
    text count as one document and are treated alike.
    """
    gone = recurring_lines(docs, id_col, text_col, min_documents, min_tokens, passage_tokens, passage_bytes)
    named, at, parts = (free_name(docs, c) for c in ("line_document", "dropped_document", "dropped_parts"))
    dropped = stored(gone.groupBy(F.col("doc").alias(at)).agg(F.collect_set("part").alias(parts)), "dropped_lines")
    lines = F.split(text_col, "\n")
    # Exceptions by position: sets on both sides, so a text of many lines takes time in proportion.
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(parts))
    text = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n"))[0]
    counts = {"n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)).cast("long"), "n_dropped_lines": F.when(F.col(parts).isNull(), 0).otherwise(F.size(parts)).cast("long")}
    # The dropped lines grow with the documents, so this join shuffles at every size and never gathers them for a broadcast.
    joined = docs.withColumn(named, document_key(id_col, text_col)).join(dropped.hint("merge"), F.col(named) == F.col(at), "left")
    return joined.select(
        *(F.when(F.col(parts).isNull(), F.col(c)).otherwise(text).alias(c) if c == text_col else F.col(c) for c in docs.columns if c.lower() not in counts),
        *(c.alias(name) for name, c in counts.items()),
    )
