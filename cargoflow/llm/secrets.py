"""Secret scans: a wide pattern finds candidates, and a random forest drops the false positives."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.llm.columns import document_key, let
from cargoflow.llm.storage import free_name, stored

# A run of 16 or more letters, digits and signs of keys, with a digit in it; equals signs belong to its end, not to a name before a value.
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
# What is assigned to a secret's name may be shorter, have any signs and no digit; in quotes it ends with them.
ASSIGNED = (
    r"(?<=[=:>\s\"'`])(?<=[=:>][ \t]{0,2}[\"'`]?|(?i:bearer) )"
    r"(?<=(?i:token|secret|passw(?:or)?d|passwd|passphrase|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|credentials?)"
    r"[A-Za-z0-9_-]{0,16}[\"'`]?[ \t]{0,2}[=:>][ \t]{0,2}[\"'`]?|(?i:bearer) )"
    r"(?!(?i:bearer|basic) )(?:(?<=[\"'`])[^\s\"'`]{6,}|[^\s\"'`&;,<>(){}\[\]]{5,}[^\s\"'`&;,<>(){}\[\].:?])"
)
CANDIDATE = f"{ASSIGNED}|{KEY}"
# Words that people put into file names, placeholders and identifiers, but chance doesn't put into keys.
DICTIONARY = (
    "access account admin api app asset backup build change client config data demo dummy example file fixture here image index insert "
    "key local main name order package page part placeholder product release replace report sample secret server service session static "
    "table test token user value version your"
).split()
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential)"
HARMLESS_WORDS = r"(?i)(commit|revision|sha\d*|md5|checksum|digest|hash|uuid|guid|etag|card|phone|order|invoice|isbn|build|version)"
TRIAL_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([/_.-]|$)"
NEIGHBOURHOOD = 40
# Parts of passwords that people think up.
PASSWORD_WORDS = "maple river falcon summer dragon purple monkey winter coffee tiger shadow hunter soccer orange silver rocket".split()
# What stands behind a secret's name in prose, forms and code without being one.
COMMON_VALUES = (
    "required optional string number boolean undefined forgotten incorrect expired invalid missing nothing something whatever please "
    "******** xxxxxxxx ........ request.form settings.password self.token_name process.env os.environ"
).split()
FEATURES = (
    "length", "changes", "digit_pairs", "letter_pairs", "dictionary", "trial_path", "in_path", "secret_word", "harmless_word", "assigned"
)


def candidates(text: Column) -> Column:
    """Array of ``value, before, after``: every candidate with the text around it, other candidates included."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split(text, CANDIDATE).alias("between"))
    near = lambda p: F.transform(p["values"], lambda v, i: F.struct(
        v.alias("value"),
        F.right(F.concat_ws("", F.get(p["between"], i - 1), F.get(p["values"], i - 1), F.get(p["between"], i)), F.lit(NEIGHBOURHOOD)).alias("before"),
        F.left(F.get(p["between"], i + 1), F.lit(NEIGHBOURHOOD)).alias("after"),
    ))
    return let(parts, near)


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features to ``findings(value, before, after, path)``; nulls count as empty."""
    value, before, after, path = (F.coalesce(F.col(c), F.lit("")) for c in ("value", "before", "after", "path"))
    size = F.greatest(F.length(value), F.lit(1)).cast("double")
    # Words of another line or field say nothing about this value.
    named = F.regexp_extract(before, r"[^\n&;,]*\w[^\n&;,]*\s*$", 0)
    classes = value
    for pattern, letter in (("[0-9]", "0"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[^0aA]", "-")):
        classes = F.regexp_replace(classes, pattern, letter)
    share = lambda left: (F.length(value) - F.length(left)) / size
    features = {
        "length": F.length(value).cast("double"),
        # Transitions between neighbouring characters: to another class, within digits, within letters of one case.
        "changes": F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) / size,
        "digit_pairs": share(F.regexp_replace(classes, "00+", "")),
        "letter_pairs": share(F.regexp_replace(classes, "aa+|AA+", "")),
        "dictionary": share(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")),
        "trial_path": path.rlike(TRIAL_PATHS).cast("double"),
        "in_path": (before.rlike(r"[/.]$") | value.rlike("/.*/") | after.rlike(r"^[.][a-z]")).cast("double"),
        "secret_word": named.rlike(SECRET_WORDS).cast("double"),
        "harmless_word": named.rlike(HARMLESS_WORDS).cast("double"),
        "assigned": before.rlike(r"""[=:]\s*["'`]?$""").cast("double"),
    }
    return findings.withColumns(features)


def made_up_findings(spark: SparkSession, rows: int = 20_000) -> DataFrame:
    """Labelled findings to start with, until people have labelled real ones.

    All values are invented: hashes of row numbers in the usual forms of keys
    (``is_secret`` 1), and of checksums, numbers, placeholders and file names
    (0), each after words that such values stand behind.
    """
    h = F.sha2(F.concat(F.lit("made up "), F.col("id").cast("string")), 256)
    b64 = F.translate(F.base64(F.unhex(h)), "=\r\n", "")
    digits = F.rpad(F.translate(h, "abcdef", ""), 40, "7")
    uuid = F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod("id", F.lit(len(DICTIONARY))) + 1).cast("int"))
    other = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.col("id") * 7 + 3, F.lit(len(DICTIONARY))) + 1).cast("int"))
    thought_up = F.initcap(F.element_at(F.array(*map(F.lit, PASSWORD_WORDS)), (F.pmod("id", F.lit(len(PASSWORD_WORDS))) + 1).cast("int")))
    cases = [
        ('token = "', F.substring(h, 1, 40), '"', 1), ("api_key: '", F.substring(b64, 1, 32), "'", 1), ("PASSWORD=", F.substring(b64, 1, 18), "\n", 1),
        ("AWS_SECRET_ACCESS_KEY=", F.substring(b64, 1, 40), "\n", 1), ("Authorization: Bearer ", b64, "\n", 1), ('"client_secret": "', F.substring(h, 1, 32), '",', 1),
        ("auth_token=", F.concat(F.lit("tk_"), F.substring(b64, 1, 24)), "&", 1), ("private key ", F.substring(h, 1, 64), " ", 1),
        ("DB_PASSWORD=", F.substring(b64, 1, 10), "\n", 1), ("password: '", F.concat(thought_up, F.substring(digits, 1, 2), F.lit("!")), "'", 1),
        ("pwd=", F.concat(F.lower(thought_up), F.substr(digits, F.lit(1), (F.pmod("id", F.lit(4)) + 1).cast("int"))), "\n", 1), ("?token=", F.substring(h, 1, 12), "&", 1),
        ("password = ", word, "\n", 0), ("token: ", F.concat(F.lit("get"), F.initcap(word), F.lit("Token")), "(", 0), ("secret = ", F.concat(word, F.lit("."), other), "\n", 0),
        ('"api_key": "', F.concat(F.lit("<your-"), word, F.lit(">")), '"', 0), ("auth_token=", F.concat(F.lit("$"), F.upper(word), F.lit("_"), F.upper(other)), "\n", 0),
        ("password: ", F.element_at(F.array(*map(F.lit, COMMON_VALUES)), (F.pmod("id", F.lit(len(COMMON_VALUES))) + 1).cast("int")), "\n", 0),
        ("commit ", F.substring(h, 1, 40), " ", 0), ("sha256:", h, " ", 0), ("md5 = ", F.substring(h, 1, 32), " ", 0), ("id: ", uuid, " ", 0),
        ("and then ", F.substring(digits, 1, 16), " was", 0), ("card ", F.substring(digits, 1, 16), ",", 0), ("token = \"", F.concat(F.lit("your-"), word, F.lit("-token-here-123")), '"', 0),
        ("/static/", F.concat(word, F.lit("/js/main-"), F.substring(h, 1, 8)), ".js", 0), ("see ", F.concat(word, F.lit("_report_version_"), F.substring(digits, 1, 4)), ".pdf", 0),
        ("password: ", F.concat(F.lit("example-"), word, F.lit("-0123456789")), " ", 0), ("the ", F.concat(word, F.lit("-"), F.substring(digits, 1, 12)), " of", 0),
        ("in the ", F.substring(h, 1, 40), " of", 0),
    ]
    made = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), v.alias("value"), F.lit(a).alias("after"), F.lit(y).alias("is_secret")) for b, v, a, y in cases)))
    # One in ten lies under a test folder, where keys are for show.
    path = F.when(F.col("id") % 10 == 0, "tests/fixtures/settings.py").otherwise("src/settings.py")
    found = spark.range(-(-rows // len(cases))).select(path.alias("path"), F.col("id"), made.alias("f")).select("path", "f.*")
    return found.withColumn("is_secret", F.when(F.col("path").startswith("tests"), 0).otherwise(F.col("is_secret")))


def train_forest(findings: DataFrame, max_rows: int = 100_000, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Random forest from ``findings(value, before, after, path, is_secret)``, on ``max_rows`` of them at most."""
    rows = with_features(findings.where(F.col("is_secret").isNotNull()).limit(max_rows)).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def mask_secrets(
    docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source", mask: str = "[secret]"
) -> DataFrame:
    """``docs`` with every confirmed secret replaced by ``mask``; adds ``n_candidates`` and ``n_secrets``.

    Both count distinct values in a text.  Only texts with a candidate are
    shuffled; all others, null texts among them, pass through with zeros.
    """
    counts = ("n_candidates", "n_secrets")
    text = F.col(text_col)
    key, at, secrets, number = (free_name(docs, c) for c in ("scanned_document", "found_document", "found_secrets", "found_count"))
    plain = [F.col(c) for c in docs.columns if c.lower() not in counts]
    suspect = F.coalesce(text.rlike(CANDIDATE), F.lit(False))
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    found = (
        docs.where(suspect)
        .select(document_key(id_col, text_col).alias("doc"), path.alias("path"), F.explode(candidates(text)).alias("c"))
        .select("doc", "path", "c.*")
    )
    judged = forest.transform(with_features(found)).groupBy("doc", "value").agg(F.max("prediction").alias("secret"))
    by_document = stored(
        judged.groupBy(F.col("doc").alias(at)).agg(
            F.count(F.lit(1)).alias(number),
            # Longest first, so that a secret inside another doesn't break it.
            F.sort_array(F.collect_list(F.when(F.col("secret") == 1, F.struct(F.length("value").alias("n"), F.col("value").alias("v")))), asc=False).alias(secrets),
        ),
        "found_secrets",
    )
    # Only as a whole: a short secret may also be part of a longer word or number.
    whole = lambda v: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    masked = F.aggregate(F.col(secrets), text, lambda t, s: F.regexp_replace(t, whole(s["v"]), F.lit(mask.replace("\\", r"\\").replace("$", r"\$"))))
    scanned = docs.where(suspect).withColumn(key, document_key(id_col, text_col)).join(by_document, F.col(key) == F.col(at))
    return (
        docs.where(~suspect).select(*plain, *(F.lit(0).cast("long").alias(c) for c in counts))
        .unionByName(scanned.select(
            *(masked.alias(text_col) if c == text_col else F.col(c) for c in docs.columns if c.lower() not in counts),
            F.col(number).alias(counts[0]), F.size(secrets).cast("long").alias(counts[1]),
        ))
    )
