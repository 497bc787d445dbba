"""Text normalisation and lenient parsing of spreadsheet values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoflow.functions import rules


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty strings read as null."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def normalize_header(c: Column | str, abbreviations=rules.ABBREVIATIONS) -> Column:
    """Normalised header text used for fuzzy column matching.

    Null becomes ''; lower-case; quotes deleted; other punctuation to spaces;
    spaces collapsed; a plural ending singularised; then a leading
    abbreviation expanded.  Letters of any script count as word characters.
    """
    s = F.lower(F.trim(F.coalesce(col_(c), F.lit(""))))
    s = F.regexp_replace(s, "['\"’]", "")
    s = F.regexp_replace(s, r"(?U)[^\w\s]", " ")
    s = F.trim(F.regexp_replace(s, r"(?U)\s+", " "))
    s = _singularise(s)
    for short, full in abbreviations:
        s = F.regexp_replace(s, "^" + _regex_quote(short) + "(?= |$)", full)
    return F.trim(s)


def _singularise(s: Column) -> Column:
    n = F.length(s)
    return (
        F.when((n > 2) & s.endswith("ies"), F.concat(s.substr(F.lit(1), n - 3), F.lit("y")))
        .when((n > 3) & s.rlike("(s|x|z|ch|sh)es$"), s.substr(F.lit(1), n - 2))
        .when((n > 2) & s.endswith("s") & ~s.endswith("ss"), s.substr(F.lit(1), n - 1))
        .otherwise(s)
    )


def _regex_quote(text: str) -> str:
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in text)


def is_na_token(c: Column | str, tokens=rules.NA_TOKENS) -> Column:
    """True where the trimmed text is a "no value" token (any case)."""
    return F.lower(F.trim(col_(c))).isin(list(tokens))


def parse_number(c: Column | str, tokens=rules.NA_TOKENS) -> Column:
    """Number from text with thousands commas removed; NA tokens and bad text give null."""
    raw = col_(c).cast("string")
    t = F.regexp_replace(F.trim(raw), ",", "")
    # Only number-shaped text reaches the cast, so bad values never take the slow failure path.
    v = F.when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))
    return F.when(is_na_token(raw, tokens), None).otherwise(v)


def parse_number_or_zero(c: Column | str, tokens=rules.NA_TOKENS) -> Column:
    """As parse_number, with every missing or bad value read as 0."""
    return F.coalesce(parse_number(c, tokens), F.lit(0.0))


def parse_timestamp(c: Column | str, formats=rules.DATE_FORMATS, strip_prefix: str = "ATA ") -> Column:
    """Timestamp from text in any accepted shape (month first); else null.

    The text's shape picks the one format to try, so values that are not
    dates are rejected by a pattern test instead of a failed parse.
    """
    t = F.trim(col_(c).cast("string"))
    if strip_prefix:
        t = F.regexp_replace(t, "^" + _regex_quote(strip_prefix.strip()) + r"\s+", "")
    out = None
    for fmt in formats:
        shape = format_shape(fmt)
        parsed = F.try_to_timestamp(t, F.lit(fmt))
        out = F.when(t.rlike(shape), parsed) if out is None else out.when(t.rlike(shape), parsed)
    return out.cast("timestamp_ntz")


NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def format_shape(fmt: str) -> str:
    """Anchored regular expression of the text a date format can parse."""
    tokens = {"yyyy": r"[0-9]{4}", "MM": r"[0-9]{2}", "dd": r"[0-9]{2}", "HH": r"[0-9]{2}", "mm": r"[0-9]{2}",
              "ss": r"[0-9]{2}", "M": r"[0-9]{1,2}", "d": r"[0-9]{1,2}"}
    out, i = "^", 0
    while i < len(fmt):
        for tok in ("yyyy", "MM", "dd", "HH", "mm", "ss", "M", "d"):
            if fmt.startswith(tok, i):
                out += tokens[tok]
                i += len(tok)
                break
        else:
            out += _regex_quote(fmt[i]) if fmt[i] != " " else " "
            i += 1
    return out + "$"


def parse_iso_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text, optionally followed by a time; NA tokens and bad text give null."""
    t = F.trim(col_(c).cast("string"))
    return F.when(~is_na_token(t), parse_timestamp(t, ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"), strip_prefix="").cast("date"))


def looks_like_date(c: Column | str, patterns=rules.DATE_PATTERNS) -> Column:
    """True where the text contains a date-shaped match."""
    v = col_(c)
    out = F.lit(False)
    for p in patterns:
        out = out | F.coalesce(v.rlike(p), F.lit(False))
    return out
