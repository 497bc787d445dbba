"""RDF triples from rows, the ledger and daily stock, and their N-Triples text.

Triples are rows ``(subject, predicate, object, object_kind, datatype)`` with
full IRIs; ``object_kind`` is ``iri`` or ``literal``.  Building them is
row-local (``inline`` over an array of structs); equal triples of one row
collapse with ``array_distinct``, as an RDF graph is a set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from cargoflow.functions.text import parse_number, parse_timestamp

NS = "http://example.com/cargo#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Invoice columns and the properties they map to.
INVOICE_FIELD_MAP: tuple[tuple[str, str], ...] = (
    ("operation_month", "hasDate"),
    ("shipment_no", "hasCase"),
    ("category", "hasStorageType"),
    ("cntr_q_in", "hasQuantity"),
    ("cntr_q_out", "hasQuantity"),
    ("pkgs", "hasPackageCount"),
    ("weight_kg", "hasWeight"),
    ("cbm", "hasVolume"),
    ("total_cost", "hasAmount"),
    ("amount", "hasAmount"),
)

# Case-sheet columns and the properties they map to.
CASE_SHEET_FIELD_MAP: tuple[tuple[str, str], ...] = (
    ("case_no", "hasCase"),
    ("pkg", "hasQuantity"),
    ("site", "hasSite"),
    ("etd_atd", "hasDate"),
    ("price", "hasAmount"),
    ("cbm", "hasVolume"),
    ("gw_kg", "hasWeight"),
)

# Class tree of the ontology: class and its direct parent.
CLASS_PARENTS: tuple[tuple[str, str], ...] = (
    ("Event", "Thing"),
    ("Location", "Thing"),
    ("Object", "Thing"),
    ("TransportEvent", "Event"),
    ("StockSnapshot", "Event"),
    ("Warehouse", "Location"),
    ("Site", "Location"),
    ("IndoorWarehouse", "Warehouse"),
    ("OutdoorWarehouse", "Warehouse"),
    ("DangerousCargoWarehouse", "Warehouse"),
    ("Case", "Object"),
    ("Item", "Object"),
)


def class_ancestors(parents=CLASS_PARENTS) -> list[tuple[str, str]]:
    """(class, class-or-ancestor) pairs of the fixed class tree, the class itself included."""
    up = dict(parents)
    out = []
    for cls in {c for pair in parents for c in pair}:
        cur = cls
        while cur is not None:
            out.append((cls, cur))
            cur = up.get(cur)
    return sorted(out)


def iri(local: Column) -> Column:
    return F.concat(F.lit(NS), local)


def safe_name(c: Column) -> Column:
    """Text usable inside an IRI: white space becomes '_', other characters are percent-encoded, so names stay distinct."""
    return F.url_encode(F.regexp_replace(F.trim(c), r"\s+", "_"))


def decimal_lexical(c: Column) -> Column:
    """xsd:decimal lexical form (no exponent, no trailing zeros)."""
    s = c.cast("decimal(38,15)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def typed_literal(c: Column, dtype) -> tuple[Column, Column]:
    """(lexical form, datatype IRI or null) of a value by its type; text is tried as number, then date."""
    if isinstance(dtype, NumericType):
        return decimal_lexical(c), F.lit(XSD + "decimal")
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd"), F.lit(XSD + "date")
    # Cheap shape tests first, so the parsers only see values that can succeed.
    numeric = c.rlike(r"^\s*-?[0-9][0-9,]*(\.[0-9]+)?\s*$")
    num = F.when(numeric, parse_number(c, tokens=()))
    ts = F.when(~numeric & c.rlike(r"[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4}"), parse_timestamp(c))
    lex = F.when(num.isNotNull(), decimal_lexical(num)).when(ts.isNotNull(), F.date_format(ts, "yyyy-MM-dd")).otherwise(c.cast("string"))
    dt = F.when(num.isNotNull(), F.lit(XSD + "decimal")).when(ts.isNotNull(), F.lit(XSD + "date"))
    return lex, dt


def _triple(s: Column, p: str, o: Column, kind: str, dt: Column | None) -> Column:
    return F.struct(
        s.alias("subject"), F.lit(p).alias("predicate"), o.alias("object"), F.lit(kind).alias("object_kind"),
        (dt if dt is not None else F.lit(None).cast("string")).alias("datatype"),
    )


def rows_to_triples(df: DataFrame, subject: Column, class_name: str, field_map) -> DataFrame:
    """A type triple per row and one triple per non-null mapped cell, typed by value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    s = F.col("_s")
    items = [_triple(s, RDF_TYPE, F.lit(NS + class_name), "iri", None)]
    for col, prop in field_map:
        if col not in types:
            continue
        lex, dt = typed_literal(F.col(col), types[col])
        keep = F.col(col).isNotNull() & (F.trim(F.col(col).cast("string")) != "")
        items.append(F.when(keep, _triple(s, NS + prop, lex, "literal", dt)))
    arr = F.array_distinct(F.filter(F.array(*items), lambda x: x.isNotNull()))
    return df.select(subject.alias("_s"), *[F.col(c) for c, _ in field_map if c in types]).select(F.inline(arr))


def row_subject(prefix: str = "TransportEvent") -> Column:
    """Subject IRI of a source row: file name and 1-based row number (row numbers repeat across files)."""
    return iri(F.concat(
        F.lit(prefix + "_"), safe_name(F.col("source_file")), F.lit("_"), F.format_string("%05d", F.col("row_no") + 1)
    ))


def invoice_triples(lines: DataFrame) -> DataFrame:
    """Triples of invoice lines, typed as the invoice loader types them (numbers, dates, normalised category)."""
    from cargoflow.sources.invoices import invoice_load

    return rows_to_triples(invoice_load(lines), row_subject("TransportEvent"), "TransportEvent", INVOICE_FIELD_MAP)


def case_sheet_triples(case_sheet: DataFrame) -> DataFrame:
    return rows_to_triples(case_sheet, row_subject("CaseRecord"), "Case", CASE_SHEET_FIELD_MAP)


def location_iri(c: Column) -> Column:
    return iri(F.concat(F.lit("Location_"), safe_name(c)))


def ledger_triples(legs: DataFrame) -> DataFrame:
    """TransportEvent triples of ledger legs; locations are IRIs, the type a string literal."""
    s = iri(F.concat(
        F.lit("Leg_"), safe_name(F.col("source_file")), F.lit("_"), F.col("row_no").cast("string"), F.lit("_"),
        F.col("seq").cast("string"), F.lit("_"), F.col("tx_type"),
    ))
    items = [
        _triple(s, RDF_TYPE, F.lit(NS + "TransportEvent"), "iri", None),
        _triple(s, NS + "hasCase", F.col("case"), "literal", None),
        _triple(s, NS + "hasLocation", location_iri(F.col("location")), "iri", None),
        _triple(s, NS + "fromLocation", location_iri(F.col("from_loc")), "iri", None),
        _triple(s, NS + "toLocation", location_iri(F.col("to_loc")), "iri", None),
        _triple(s, NS + "hasDate", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss"), "literal", F.lit(XSD + "dateTime")),
        _triple(s, NS + "hasQuantity", F.col("qty").cast("string"), "literal", F.lit(XSD + "integer")),
        _triple(s, NS + "hasTransactionType", F.col("tx_type"), "literal", None),
    ]
    arr = F.filter(F.array(*items), lambda x: x["object"].isNotNull())
    return legs.select(F.inline(arr))


def snapshot_triples(daily: DataFrame) -> DataFrame:
    """StockSnapshot triples of daily stock rows."""
    s = iri(F.concat(F.lit("StockSnapshot_"), safe_name(F.col("location")), F.lit("_"), F.date_format("day", "yyyyMMdd")))

    def num(c):
        return F.col(c).cast("string")

    items = [
        _triple(s, RDF_TYPE, F.lit(NS + "StockSnapshot"), "iri", None),
        _triple(s, NS + "hasLocation", location_iri(F.col("location")), "iri", None),
        _triple(s, NS + "hasDate", F.date_format("day", "yyyy-MM-dd"), "literal", F.lit(XSD + "date")),
        _triple(s, NS + "hasOpeningStock", num("opening"), "literal", F.lit(XSD + "integer")),
        _triple(s, NS + "hasInbound", num("in_qty"), "literal", F.lit(XSD + "integer")),
        _triple(s, NS + "hasOutbound", num("out_qty"), "literal", F.lit(XSD + "integer")),
        _triple(s, NS + "hasClosingStock", num("closing"), "literal", F.lit(XSD + "integer")),
    ]
    return daily.select(F.inline(F.array(*items)))


def location_triples(locations: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each location as a resource typed with its taxonomy class and every ancestor class."""
    spark = locations.sparkSession
    anc = spark.createDataFrame(class_ancestors(), "loc_group string, cls string")
    kinds = taxonomy.select("location", "loc_group").union(
        taxonomy.select("location", F.when(F.col("loc_kind") == "SITE", "Site").otherwise("Warehouse").alias("loc_group"))
    )
    names = locations.select("location").distinct()
    locs = names.join(kinds, "location", "left")
    typed = locs.join(F.broadcast(anc), "loc_group", "left").select(
        "location", F.coalesce("cls", F.lit("Location")).alias("cls")
    ).distinct()
    s = location_iri(F.col("location"))
    return typed.select(
        s.alias("subject"), F.lit(RDF_TYPE).alias("predicate"), iri(F.col("cls")).alias("object"),
        F.lit("iri").alias("object_kind"), F.lit(None).cast("string").alias("datatype"),
    ).unionByName(names.select(
        s.alias("subject"), F.lit("http://www.w3.org/2000/01/rdf-schema#label").alias("predicate"),
        F.col("location").alias("object"), F.lit("literal").alias("object_kind"), F.lit(None).cast("string").alias("datatype"),
    ))


def ledger_graph(legs: DataFrame, daily: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Legs, daily snapshots and locations with their classes as one set of triples."""
    locs = legs.select("location").union(daily.select("location")).where(
        F.col("location").isNotNull() & ~F.col("location").isin("SOURCE", "DESTINATION")
    )
    # Leg and snapshot subjects are unique per source row, so the union is already a set.
    return ledger_triples(legs).unionByName(snapshot_triples(daily)).unionByName(location_triples(locs, taxonomy))


# Lines of one compressed file, which a single task reads.
FILE_LINES = 2_000_000


def escape_literal(c: Column) -> Column:
    s = F.regexp_replace(c, r"\\", r"\\\\")
    s = F.regexp_replace(s, '"', '\\\\"')
    s = F.regexp_replace(s, "\n", "\\\\n")
    return F.regexp_replace(s, "\r", "\\\\r")


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """One N-Triples line per triple (a Turtle subset that needs no prefix header)."""
    obj = F.when(F.col("object_kind") == "iri", F.concat(F.lit("<"), F.col("object"), F.lit(">"))).otherwise(
        F.concat(
            F.lit('"'), escape_literal(F.col("object")), F.lit('"'),
            F.when(F.col("datatype").isNotNull(), F.concat(F.lit("^^<"), F.col("datatype"), F.lit(">"))).otherwise(F.lit("")),
        )
    )
    line = F.concat(F.lit("<"), F.col("subject"), F.lit("> <"), F.col("predicate"), F.lit("> "), obj, F.lit(" ."))
    return triples.select(line.alias("value"))


def write_ntriples(triples: DataFrame, path: str) -> DataFrame:
    """Write gzipped N-Triples text files under ``path`` and return the lines read back.

    Most of a line is IRIs that its neighbours repeat, so the files take a
    small part of the text's room.
    """
    ntriples_lines(triples).write.mode("overwrite").option("maxRecordsPerFile", FILE_LINES).text(path, compression="gzip")
    return triples.sparkSession.read.text(path)
