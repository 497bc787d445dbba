"""Quality rules: text statistics, and how far a document's letters and words lie from its language's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.llm.columns import let
from cargoflow.llm.storage import free_name, stored

# Frequent words of languages, for the word histogram.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im".split(),
    "fr": "de la le et les des en un du une que est pour qui dans".split(),
    "es": "de la que el en y a los del se las por un para con".split(),
}
SPACE = r"[ \t-\r]"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def run_hashes(words: Column, doublings: int) -> Column:
    """64-bit hash of every run of 2 ** ``doublings`` words, each made of the hashes of its halves."""
    runs = F.transform(words, lambda w: F.xxhash64(w))
    for half in (1 << k for k in range(doublings)):
        pairs = lambda h, by=half: F.zip_with(
            F.slice(h, 1, F.greatest(F.size(h) - by, F.lit(0))), F.slice(h, by + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)
        )
        runs = let(runs, pairs)
    return runs


def repeated_words(words: Column, doublings: int = 3) -> Column:
    """Number of words that lie in a run of 2 ** ``doublings`` words found twice or more in the text.

    Runs are compared by 64-bit hash.  Only texts that repeat a run are sorted
    to find where, so time grows with length times its logarithm at most.
    """
    window = 1 << doublings

    def places(run: Column) -> Column:
        ordered = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, k, r: F.coalesce(F.get(rows, k)["h"] == r["h"], F.lit(False))
        again = let(ordered, lambda rows: F.filter(rows, lambda r, k: same(rows, k - 1, r) | same(rows, k + 1, r)))
        return F.sort_array(F.transform(again, lambda r: r["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - p, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    found = lambda run: F.when(F.size(F.array_distinct(run)) < F.size(run), let(places(run), covered)).otherwise(0)
    return let(run_hashes(words, doublings), found)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def character_classes(text: Column) -> Column:
    """Counts of letters without capitals, capitals, digits, white space, punctuation, and other signs."""
    classes = (r"\p{Lu}+", r"\p{N}+", r"\s+", r"[.,;:!?'\"()-]+")

    def counted(left: Column) -> Column:
        counts = F.array(*(F.length(left) - F.length(F.regexp_replace(left, c, "")) for c in classes))
        signs = lambda n: F.concat(F.array(F.length(text) - F.length(left)), n, F.array(F.length(left) - F.aggregate(n, F.lit(0), lambda a, b: a + b)))
        return let(counts, signs)

    # Small letters are most of a text; without them, the other patterns have little to read.
    return let(F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""), counted).cast("array<double>")


def common_word_counts(words: Column, language: Column, common: dict[str, list[str]] | None = None) -> Column:
    """Counts of the language's common words, and of all other words; null for a language without a list."""
    common = common or COMMON_WORDS
    known = sorted(set().union(*common.values()))
    cases = F.lit(None).cast("array<string>")
    for code, listed in common.items():
        cases = F.when(language == code, F.array(*map(F.lit, listed))).otherwise(cases)

    def counted(hits: Column) -> Column:
        own = F.transform(cases, lambda w: (F.size(hits) - F.size(F.array_remove(hits, w))).cast("double"))
        return let(own, lambda n: F.concat(n, F.array(F.size(words) - F.aggregate(n, F.lit(0.0), lambda a, b: a + b))))

    return let(F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(known)), counted)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length; null if either is null or empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, b: a + b)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    spread = lambda a, b: let((a + b) / 2, lambda m: part(a, m) + part(b, m))

    def distance(h: Column) -> Column:
        apart = lambda n: total(F.zip_with(h["p"], h["q"], lambda a, b: spread(a / n["p"], b / n["q"]))) / 2
        return let(
            F.struct(total(h["p"]).alias("p"), total(h["q"]).alias("q")),
            lambda n: F.when((n["p"] > 0) & (n["q"] > 0), F.sqrt(F.greatest(F.lit(0.0), apart(n)))),
        )

    return let(F.struct(p.alias("p"), q.alias("q")), distance)


def language_code(language: Column) -> Column:
    """Two or three small letters before any ``-`` or ``_``; anything else, null included, is ``?``."""
    code = F.regexp_extract(F.lower(F.coalesce(language, F.lit(""))), r"^\s*([a-z]{2,3})(?:[-_].*)?\s*$", 1)
    return F.when(code == "", "?").otherwise(code)


def language_references(histograms: DataFrame, lang_col: str, source_col: str, letters_col: str, common_col: str) -> DataFrame:
    """Typical character and common-word histograms of each language.

    Every histogram is taken as shares, so a long text counts as much as any
    other.  The median of each class within a source, then over the sources,
    keeps odd texts from moving the reference while they are the lesser part
    of a source, or fill the lesser part of the sources.  Null histograms don't
    count.  One row per ``language``, of which there can be no more than
    26² + 26³ + 1.
    """
    sizes = {letters_col: 6, common_col: 1 + max(map(len, COMMON_WORDS.values()))}
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, b: a + b)
    shares = lambda h: let(total(h), lambda n: F.when(n > 0, F.transform(h, lambda x: x / n)))
    medians = lambda name: F.array(*(F.percentile_approx(F.get(F.col(name), F.lit(i)), 0.5) for i in range(sizes[name]))).alias(name)
    known = histograms.select(F.col(lang_col).alias("language"), F.col(source_col).alias("source"), *(shares(F.col(c)).alias(c) for c in sizes))
    by_source = known.groupBy("language", "source").agg(*map(medians, sizes))
    return by_source.groupBy("language").agg(*map(medians, sizes)).select("language", F.col(letters_col).alias("characters"), F.col(common_col).alias("common"))


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str | None = "source",
    columns: list[str] | None = None,
    max_character_distance: float = 0.3,
    max_word_distance: float = 0.27,
    min_characters: int = 200,
    min_words: int = 100,
) -> DataFrame:
    """``docs`` (or only its ``columns``) with text statistics and the verdict ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``character_distance``,
    ``word_distance`` and ``kept``; columns of these names are replaced.
    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of
    them in repeated runs.  Others are dropped if their character classes or
    common words lie too far from what is typical of their language: the medians
    of the documents that pass ``base_failed``, with an equal say for each source.
    Short texts say little about either, so each histogram counts from a
    minimum length on.  A null text has no words and fails; a null or odd
    language is compared with its like.

    Each text is read once: its statistics and histograms are written, and
    both the languages' references and the distances come from that table.
    """
    own, origin, at, split, letters, common, facts = (
        free_name(docs, c) for c in ("document_language", "document_source", "language", "document_words", "letters", "common_words", "facts")
    )
    text, words = F.coalesce(F.col(text_col), F.lit("")), F.col(split)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": let(words, repeated_words),
    }
    taken = {*counts, "base_failed", "character_distance", "word_distance", "kept"}
    carried = [c for c in columns or docs.columns if c.lower() not in taken]
    read = docs.withColumns({own: language_code(F.col(lang_col)), split: words_of(text)}).select(
        *carried,
        *(c.cast("long").alias(name) for name, c in counts.items()),
        own,
        (F.col(source_col).cast("string") if source_col else F.lit("")).alias(origin),
        character_classes(text).alias(letters),
        let(words, lambda w: common_word_counts(w, F.col(own))).alias(common),
    )
    measured = stored(read, "text_statistics")
    characters = F.aggregate(letters, F.lit(0.0), lambda a, b: a + b)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    telling = measured.where(~failed).select(
        own, origin, F.when(characters >= min_characters, F.col(letters)).alias(letters), F.when(F.col("n_words") >= min_words, F.col(common)).alias(common)
    )
    reference = language_references(telling, own, origin, letters, common).select(F.col("language").alias(at), F.struct("characters", "common").alias(facts))
    joined = measured.join(F.broadcast(reference), F.col(own) == F.col(at), "left")
    rows = joined.select(
        *carried,
        *counts,
        F.when(characters >= min_characters, js_distance(F.col(letters), F.col(facts)["characters"])).alias("character_distance"),
        F.when(F.col("n_words") >= min_words, js_distance(F.col(common), F.col(facts)["common"])).alias("word_distance"),
    )
    near = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return rows.withColumns({"base_failed": failed, "kept": ~failed & near})
