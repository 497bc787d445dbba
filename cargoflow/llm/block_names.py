"""Exact duplicates by deterministic block naming.

A text is cut into fixed-size blocks.  Equal blocks get equal integer names by
sorting; then adjacent names are paired and the pairs named in the same way,
until each text has one name.  Two texts end with the same name exactly if all
their blocks are equal, so no hash collision can merge different texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.llm.storage import stored

# Each bucket numbers its own distinct blocks; the bucket's number stands above these bits.
NAME_BITS = 40


def one_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _named(rows: DataFrame, buckets: int, salts: int) -> DataFrame:
    """Replace ``block`` by an integer ``name``, equal for equal blocks only.

    Rows meet by bucket of the block and salt of the document, and are sorted
    and numbered there; then one row per salt and distinct block is sorted
    again to agree on a name.  So a block that fills a third of the table is
    spread over all salts and reaches the second step once for each.
    """
    place = F.struct(*(c for c in rows.columns if c != "block"))
    dealt = lambda n, *by: F.coalesce(F.pmod(F.xxhash64(*by), F.lit(n)), F.lit(0))
    keyed = rows.select("block", place.alias("place"), dealt(buckets, "block").alias("bucket"), dealt(salts, "doc", "part").alias("salt"))
    # Both uses below need all columns of this order, none of them null, so that they share one shuffle of the blocks.
    order = Window.partitionBy("bucket", "salt").orderBy("block", "place")
    numbered = keyed.withColumn("new", (~F.lag("block").over(order).eqNullSafe(F.col("block"))).cast("long")).withColumn(
        "local", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    names = (
        numbered.where("new = 1")
        .withColumn("rank", F.dense_rank().over(Window.partitionBy("bucket").orderBy("block")))
        .select("bucket", "salt", "local", F.expr(f"shiftleft(bucket, {NAME_BITS}) + rank").alias("name"))
    )
    return numbered.select("bucket", "salt", "local", "place").join(names, ["bucket", "salt", "local"]).select("place.*", "name")


def identities(texts: DataFrame, block_bytes: int = 4096, buckets: int = 1024, salts: int = 32) -> DataFrame:
    """One identity per ``doc`` of ``texts(doc, text)``: equal ``(level, name)`` exactly for equal texts.

    ``level`` is the number of pairing steps, which follows from the length.
    Each step works on half the rows of the one before; its names are written
    to the shared folder.
    """
    data = F.encode("text", "UTF-8")
    count = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast("int")
    blocks = (
        texts.select("doc", count.alias("parts"), data.alias("data"))
        .select("doc", "parts", "data", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .select("doc", "parts", "part", F.expr(f"substring(data, part * {block_bytes} + 1, {block_bytes})").alias("block"))
    )
    named = stored(_named(blocks, buckets, salts), "block_names")
    longest = named.agg(F.max("parts")).first()[0] or 1
    done = [named.where("parts = 1").select("doc", F.lit(0).alias("level"), "name")]
    for level in range(1, (longest - 1).bit_length() + 1):
        even = F.col("part") % 2 == 0
        pairs = (
            named.where("parts > 1")
            .groupBy("doc", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.floor(F.col("part") / 2).cast("int").alias("part"))
            .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"))
            .select("doc", "parts", "part", F.struct("left", "right").alias("block"))
        )
        named = stored(_named(pairs, buckets, salts), "block_names")
        done.append(named.where("parts = 1").select("doc", F.lit(level).alias("level"), "name"))
    return reduce(DataFrame.unionByName, done)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """Groups of rows whose texts are equal up to the kind and amount of white space between words.

    Returns one row per input row: the id column, ``keep_id`` (smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  A null text counts as empty.  Rows that repeat both id and text
    count each in ``group_size`` and are kept or dropped together; a group of
    nothing but null ids has a null ``keep_id`` and is kept.
    """
    text = one_space(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("doc", F.struct("id", F.xxhash64("text").alias("hash")))
    names = identities(texts.select("doc", "text"), **how).distinct()
    rows = stored(texts.select("id", "doc", F.sha2("text", 256).alias("text_sha256")).join(names, "doc").drop("doc"), "text_identities")
    groups = stored(rows.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text_groups")
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
