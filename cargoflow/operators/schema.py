"""Schema discovery over workbook cells: sheet choice, header normalisation, column-role detection.

Workbooks are held as two long tables: ``headers`` (one row per header cell)
and ``cells`` (one row per non-empty data cell).  One job resolves any number
of files with different layouts; each detection is a per-sheet ``min_by`` /
``max_by`` over a priority, never a per-file loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.functions.locations import header_location
from cargoflow.functions.text import looks_like_date, normalize_header, parse_timestamp

SHEET = ["source_file", "sheet_no"]


def readable_files(cells: DataFrame) -> DataFrame:
    """Predicate columns used to decide which workbook files are case lists."""
    f = F.col("source_file")
    return cells.withColumn(
        "_reason",
        F.when(F.lower(f).contains("invoice"), "invoice workbook").when(f.startswith("~$"), "lock file"),
    )


def workbook_scan(cells: DataFrame) -> DataFrame:
    """Cells of case-list workbooks: invoice workbooks, lock files and sheets without data rows are skipped."""
    c = readable_files(cells).where(F.col("_reason").isNull()).drop("_reason")
    with_rows = c.where(F.col("row_no").isNotNull()).select(*SHEET).distinct()
    return c.join(with_rows, SHEET, "left_semi")


def workbook_rejects(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per skipped file with the reason: invoice workbook, lock file or no data rows."""
    files = headers.select("source_file").union(cells.select("source_file")).distinct()
    tagged = readable_files(files)
    with_data = cells.where(F.col("row_no").isNotNull()).select("source_file").distinct().withColumn("_has", F.lit(True))
    t = tagged.join(with_data, "source_file", "left")
    reason = F.coalesce(F.col("_reason"), F.when(F.col("_has").isNull(), F.lit("no data rows")))
    return t.select("source_file", reason.alias("reason")).where(F.col("reason").isNotNull())


def sheet_select(headers: DataFrame, mode: str = "case_list") -> DataFrame:
    """One sheet per workbook.

    ``case_list``: the lowest-numbered sheet whose name contains both 'case' and
    'list', else the first sheet.  ``widest``: most header cells, lowest number
    on ties.
    """
    sheets = headers.groupBy("source_file", "sheet_no", "sheet").agg(F.count("*").alias("_width"))
    if mode == "case_list":
        name = F.lower("sheet")
        prio = F.struct(F.when(name.contains("case") & name.contains("list"), 0).otherwise(1), F.col("sheet_no"))
    elif mode == "widest":
        prio = F.struct((-F.col("_width")).alias("w"), F.col("sheet_no"))
    else:
        raise ValueError(f"unknown sheet choice {mode!r}")
    pick = sheets.groupBy("source_file").agg(F.min_by(F.struct("sheet_no", "sheet"), prio).alias("_s"))
    return pick.select("source_file", F.col("_s.sheet_no").alias("sheet_no"), F.col("_s.sheet").alias("sheet"))


def normalized_headers(headers: DataFrame) -> DataFrame:
    """Every distinct header text (null read as '') with its normalised form."""
    h = headers.select(F.coalesce("header", F.lit("")).alias("header")).distinct()
    return h.select("header", normalize_header("header").alias("normalized"))


def _leftmost(df: DataFrame, prio=None) -> DataFrame:
    p = prio if prio is not None else F.col("col_no")
    g = df.groupBy(*SHEET).agg(F.min_by(F.struct("col_no", "header"), p).alias("_c"))
    return g.select(*SHEET, F.col("_c.col_no").alias("col_no"), F.col("_c.header").alias("header"))


def detect_case_column(headers: DataFrame, keywords=rules.CASE_KEYWORDS) -> DataFrame:
    """Per sheet: the leftmost header containing a case keyword (lower-cased)."""
    low = F.lower(F.trim("header"))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | low.contains(k)
    return _leftmost(headers.where(F.coalesce(cond, F.lit(False))))


def detect_quantity_column(headers: DataFrame, keywords=rules.QUANTITY_KEYWORDS) -> DataFrame:
    """Per sheet: the leftmost header whose normalised form contains, or is contained in, a quantity keyword."""
    n = normalize_header("header")
    words = F.array(*[F.lit(k) for k in keywords])
    hit = F.exists(words, lambda k: F.when(n == "", False).otherwise(n.contains(k) | k.contains(n)))
    return _leftmost(headers.where(hit))


def detect_status_columns(headers: DataFrame, roles=rules.STATUS_ROLES) -> DataFrame:
    """Per sheet and status role: the rightmost header naming ``status_<role>`` or ``status <role>``."""
    low = F.lower(F.trim("header"))
    role = None
    for r in roles:
        cond = low.contains(f"status_{r}") | low.contains(f"status {r}")
        role = F.when(cond, F.lit(r)) if role is None else role.when(cond, F.lit(r))
    h = headers.withColumn("role", role).where(F.col("role").isNotNull())
    g = h.groupBy(*SHEET, "role").agg(F.max_by(F.struct("col_no", "header"), "col_no").alias("_c"))
    return g.select(*SHEET, "role", F.col("_c.col_no").alias("col_no"), F.col("_c.header").alias("header"))


def column_cell_types(cells: DataFrame) -> DataFrame:
    """Per sheet column: cell count and whether every cell is a number."""
    return cells.groupBy(*SHEET, "col_no").agg(
        F.count("*").alias("_cells"), F.bool_and(F.col("cell_type") == "number").alias("_all_number")
    )


def detect_amount_column(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sheet: leftmost amount/amt header, else leftmost numeric column with a value keyword, else leftmost numeric column."""
    low = F.lower(F.coalesce("header", F.lit("")))

    def has_any(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        return cond

    types = column_cell_types(cells)
    h = headers.join(types, [*SHEET, "col_no"], "left")
    numeric = F.coalesce(F.col("_all_number") & (F.col("_cells") > 0), F.lit(False))
    tier = (
        F.when(has_any(rules.AMOUNT_WORDS), 0)
        .when(has_any(rules.AMOUNT_FALLBACK_WORDS) & numeric, 1)
        .when(numeric, 2)
    )
    c = h.withColumn("_tier", tier).where(F.col("_tier").isNotNull())
    return _leftmost(c, F.struct("_tier", "col_no"))


def header_locations(headers: DataFrame) -> DataFrame:
    """Warehouse named by each distinct header once date words are removed (UNKNOWN if none)."""
    h = headers.select("header").distinct()
    return h.select("header", header_location("header").alias("location"))


def first_cells(cells: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cells (by row) of every sheet column.

    ``row_number() <= n`` lets Spark keep only the top rows per column before
    the shuffle (window group limit).
    """
    w = Window.partitionBy(*SHEET, "col_no").orderBy("row_no")
    return cells.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def detect_date_columns(headers: DataFrame, cells: DataFrame, sample: int = 5) -> DataFrame:
    """Columns naming a known warehouse whose first cells are at least half date-like."""
    s = first_cells(cells, sample)
    datey = (F.col("cell_type") == "date") | looks_like_date("value")
    votes = s.groupBy(*SHEET, "col_no").agg(F.count("*").alias("_n"), F.count_if(datey).alias("_d"))
    h = headers.select(*SHEET, "col_no", "header", header_location("header").alias("location")).where(F.col("location") != "UNKNOWN")
    j = votes.join(h, [*SHEET, "col_no"], "inner").where(F.col("_d") * 2 >= F.col("_n"))
    return j.select(*SHEET, "col_no", "header", "location")


def tail_completeness(headers: DataFrame, cells: DataFrame, offset: int) -> DataFrame:
    """Per sheet date column: data rows from ``offset`` on, and how many of them have a cell in that column."""
    dates = detect_date_columns(headers, cells).select(*SHEET, "col_no")
    tail = cells.where(F.col("row_no") >= offset)
    rows = tail.groupBy(*SHEET).agg(F.countDistinct("row_no").alias("rows"))
    filled = tail.join(dates, [*SHEET, "col_no"], "left_semi").groupBy(*SHEET, "col_no").agg(F.count("*").alias("filled"))
    out = dates.join(rows, SHEET, "left").join(filled, [*SHEET, "col_no"], "left")
    return out.select(*SHEET, "col_no", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("filled", F.lit(0)).alias("filled"))


def sheet_layouts(headers: DataFrame) -> DataFrame:
    """Distinct layouts (ordered header lists) with the number of sheets and the first file using each."""
    per_sheet = headers.groupBy(*SHEET).agg(
        F.array_sort(F.collect_list(F.struct("col_no", F.coalesce("header", F.lit("")).alias("h")))).alias("_hs")
    ).select("source_file", F.transform("_hs", lambda e: e["h"]).alias("headers"))
    return per_sheet.groupBy("headers").agg(F.count("*").alias("sheets"), F.min("source_file").alias("example_file"))


def _rule_table(spark, field_rules):
    rows = []
    for fi, (field, aliases) in enumerate(field_rules):
        for ai, alias in enumerate(aliases):
            rows.append((field, fi, alias, ai))
    return spark.createDataFrame(rows, "field string, field_order int, alias string, alias_order int")


def map_fields(headers: DataFrame, field_rules=rules.FIELD_RULES) -> DataFrame:
    """Map each sheet's headers to standard fields: exact alias first, then containment ignoring case.

    Candidates come from a broadcast join of headers with the small, fixed rule
    table.  Per sheet the candidates are assigned greedily in the order (exact
    before containment, field order, alias order, column), skipping fields and
    headers already assigned; a header therefore serves at most one field.
    The greedy pass is an ``aggregate`` over the sheet's sorted candidate
    array, whose size is bounded by the sheet's header count times the rules.
    """
    r = F.broadcast(_rule_table(headers.sparkSession, field_rules))
    h = headers.where(F.col("header").isNotNull() & (F.trim("header") != ""))
    hl, al = F.lower(F.col("header")), F.lower(F.col("alias"))
    exact = F.col("header") == F.col("alias")
    cand = h.join(r, exact | hl.contains(al) | al.contains(hl)).select(
        *SHEET, F.struct(
            F.when(exact, 0).otherwise(1).alias("kind"), "field_order", "alias_order", "col_no", "field", "header"
        ).alias("c")
    )
    per_sheet = cand.groupBy(*SHEET).agg(F.array_sort(F.collect_list("c")).alias("cs"))
    init = F.struct(
        F.array().cast("array<int>").alias("cols"), F.array().cast("array<string>").alias("fields"),
        F.array().cast("array<struct<field:string,col_no:int,header:string>>").alias("out"),
    )

    def step(acc, c):
        free = ~F.array_contains(acc["cols"], c["col_no"]) & ~F.array_contains(acc["fields"], c["field"])
        picked = F.struct(c["field"].alias("field"), c["col_no"].alias("col_no"), c["header"].alias("header"))
        return F.when(free, F.struct(
            F.array_append(acc["cols"], c["col_no"]).alias("cols"), F.array_append(acc["fields"], c["field"]).alias("fields"),
            F.array_append(acc["out"], picked).alias("out"),
        )).otherwise(acc)

    assigned = per_sheet.select(*SHEET, F.aggregate("cs", init, step)["out"].alias("m"))
    return assigned.select(*SHEET, F.inline("m")).select(*SHEET, "field", "col_no", "header")


def mapping_coverage(headers: DataFrame, cells: DataFrame, field_rules=rules.FIELD_RULES) -> DataFrame:
    """Per sheet and rule field: whether it is present, its column, dominant cell type, first value, and the mapping rate.

    mapping_rate = present fields ÷ rule fields × 100 for the sheet.
    """
    spark = headers.sparkSession
    fields = spark.createDataFrame([(f, i) for i, (f, _) in enumerate(field_rules)], "field string, field_order int")
    sheets = headers.select(*SHEET).distinct()
    grid = sheets.crossJoin(F.broadcast(fields))
    mapped = map_fields(headers, field_rules)
    j = grid.join(mapped, [*SHEET, "field"], "left")
    col_cells = cells.join(mapped.select(*SHEET, "col_no"), [*SHEET, "col_no"], "left_semi")
    types = col_cells.groupBy(*SHEET, "col_no", "cell_type").agg(F.count("*").alias("_n")).groupBy(*SHEET, "col_no").agg(
        F.max_by("cell_type", F.struct("_n", F.col("cell_type"))).alias("value_type")
    )
    first = col_cells.groupBy(*SHEET, "col_no").agg(F.min_by("value", "row_no").alias("sample_value"))
    out = j.join(types, [*SHEET, "col_no"], "left").join(first, [*SHEET, "col_no"], "left")
    present = F.col("col_no").isNotNull()
    w = Window.partitionBy(*SHEET)
    rate = F.count_if(present).over(w) * 100.0 / F.count("*").over(w)
    return out.select(
        *SHEET, "field", present.alias("present"), "col_no", "header", "value_type", "sample_value", rate.alias("mapping_rate")
    )


def rule_difference(standard=rules.FIELD_RULES, custom=None) -> list[tuple[str, str]]:
    """Fields defined in only one of two rule sets, as (side, field)."""
    custom = custom if custom is not None else CUSTOM_FIELD_RULES
    s = {f for f, _ in standard}
    c = {f for f, _ in custom}
    return [("only_standard", f) for f in sorted(s - c)] + [("only_custom", f) for f in sorted(c - s)]


# Case-sheet specific rules (workbook header → field), used beside the standard rules.
CUSTOM_FIELD_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("case", ("Case No.", "Case_No", "MR#", "Carton", "Box", "SCT Ship No", "case no")),
    ("quantity", ("Pkg", "Q'ty", "Qty", "Quantity", "Received", "P'kg", "Pkgs", "수량")),
    ("amount", ("Amount", "Price")),
    ("volume", ("CBM",)),
    ("weight", ("G.W(kgs)", "N.W(kgs)")),
    ("departure", ("ETD/ATD",)),
    ("arrival", ("ETA/ATA",)),
)

# Custom fields allowed to extend the standard map.
CUSTOM_ALLOW_LIST: tuple[str, ...] = ("quantity", "volume", "weight", "departure", "arrival")


def mapping_reconcile(headers: DataFrame, standard=rules.FIELD_RULES, custom=CUSTOM_FIELD_RULES, allow=CUSTOM_ALLOW_LIST) -> DataFrame:
    """Rule-set comparison and each sheet's effective field map.

    Rows of kind ``only_standard`` / ``only_custom`` list fields defined in one
    rule set only.  Rows of kind ``effective`` give, per sheet, the standard
    fields found in its headers, then allow-listed custom fields found there
    and not already mapped.
    """
    spark = headers.sparkSession
    diff = spark.createDataFrame(rule_difference(standard, custom), "kind string, field string").select(
        "kind", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("sheet_no"), "field",
        F.lit(None).cast("int").alias("col_no"), F.lit(None).cast("string").alias("header"),
    )
    std = map_fields(headers, standard).withColumn("_origin", F.lit("standard"))
    cust_rules = tuple((f, a) for f, a in custom if f in set(allow))
    cust = map_fields(headers, cust_rules).withColumn("_origin", F.lit("custom"))
    cust = cust.join(std.select(*SHEET, "field"), [*SHEET, "field"], "left_anti").join(
        std.select(*SHEET, "col_no"), [*SHEET, "col_no"], "left_anti"
    )
    eff = std.unionByName(cust).select(
        F.concat(F.lit("effective_"), F.col("_origin")).alias("kind"), *SHEET, "field", "col_no", "header"
    )
    return diff.unionByName(eff)


# Header words of the columns that say where a case is, in the order in which they are tried.
LOCATION_WORDS = ("location", "warehouse", "site", "storage")

# Text that is present but means "no value".
UNUSABLE_VALUES = ("", "nan", "none", *rules.NA_TOKENS)


def coalesce_fields(cells: DataFrame, as_of, case_words=rules.CASE_KEYWORDS, location_words=LOCATION_WORDS) -> DataFrame:
    """Per data row: the first usable case number, location and arrival time.

    Case and location columns are known by words in their headers, tried in
    order; times come from the columns that name a warehouse.  Fallbacks: an
    id made of the row's place, ``UNKNOWN`` and ``as_of``.
    """
    header, value = F.lower(F.trim("header")), F.trim("value")
    usable = F.when(~F.lower(value).isin(*UNUSABLE_VALUES), value)

    def rank(words) -> Column:
        place = F.lit(None).cast("int")
        for i, word in reversed(list(enumerate(words))):
            place = F.when(header.contains(word), i).otherwise(place)
        return place

    def first(found: Column, place: Column) -> Column:
        return F.min_by(found, F.when(found.isNotNull() & place.isNotNull(), F.struct(place.alias("rank"), "col_no")))

    dated = F.when(header_location("header") != "UNKNOWN", 0)
    place_id = F.concat(F.lit("ID_"), F.concat_ws("|", "source_file", F.col("sheet_no").cast("string"), F.col("row_no").cast("string")))
    rows = cells.groupBy(*SHEET, "row_no").agg(
        first(usable, rank(case_words)).alias("case"), first(usable, rank(location_words)).alias("location"),
        first(parse_timestamp("value"), dated).alias("ts"),
    )
    return rows.select(
        *SHEET, "row_no", F.coalesce("case", place_id).alias("case"), F.coalesce("location", F.lit("UNKNOWN")).alias("location"),
        F.coalesce("ts", F.lit(as_of).cast("timestamp_ntz")).alias("ts"),
    )
