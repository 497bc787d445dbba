"""Schema discovery on made-up workbook headers and cells."""

from cargoflow.operators import schema as S

HDR = "source_file string, sheet_no int, sheet string, col_no int, header string"
CELL = "source_file string, sheet_no int, sheet string, row_no long, col_no int, header string, value string, cell_type string"


def headers(spark):
    rows = [
        ("a.xlsx", 0, "Summary", 0, "Total"),
        ("a.xlsx", 1, "Case List", 0, "Case No."), ("a.xlsx", 1, "Case List", 1, "Country"), ("a.xlsx", 1, "Case List", 2, "Q'ty"),
        ("a.xlsx", 1, "Case List", 3, "M44 Indoor"), ("a.xlsx", 1, "Case List", 4, "Status_Location "),
        ("a.xlsx", 1, "Case List", 5, "Status Location"), ("a.xlsx", 1, "Case List", 6, "Price"),
        ("b.xlsx", 0, "Sheet1", 0, "Box"), ("b.xlsx", 0, "Sheet1", 1, "MOSB ATA"), ("b.xlsx", 0, "Sheet1", 2, "Amt (AED)"),
        ("b.xlsx", 1, "Case List Old", 0, "Box"),
    ]
    return spark.createDataFrame(rows, HDR)


def cells(spark):
    rows = [
        ("a.xlsx", 1, "Case List", r, 3, "M44 Indoor", v, t)
        for r, (v, t) in enumerate([("2024-01-01", "date"), ("01/05/2024", "string"), ("TBA", "string"), ("-", "string"), ("2024-02-01", "date"), ("x", "string")])
    ] + [
        ("b.xlsx", 0, "Sheet1", r, 1, "MOSB ATA", v, "string") for r, v in enumerate(["TBA", "N/A", "ATA 2024-01-01"])
    ] + [("a.xlsx", 1, "Case List", r, 6, "Price", str(r * 10), "number") for r in range(3)]
    return spark.createDataFrame(rows, CELL)


def test_sheet_select(spark):
    got = {r.source_file: (r.sheet_no, r.sheet) for r in S.sheet_select(headers(spark)).collect()}
    assert got == {"a.xlsx": (1, "Case List"), "b.xlsx": (1, "Case List Old")}
    wide = {r.source_file: r.sheet_no for r in S.sheet_select(headers(spark), "widest").collect()}
    assert wide == {"a.xlsx": 1, "b.xlsx": 0}


def test_detect_columns(spark):
    h = headers(spark)
    case = {(r.source_file, r.sheet_no): r.header for r in S.detect_case_column(h).collect()}
    assert case[("a.xlsx", 1)] == "Case No." and case[("b.xlsx", 0)] == "Box"
    qty = {(r.source_file, r.sheet_no): r.header for r in S.detect_quantity_column(h).collect()}
    assert qty == {("a.xlsx", 1): "Country"}  # "country" contains "count": the leftmost match wins
    status = {(r.source_file, r.role): r.col_no for r in S.detect_status_columns(h).collect()}
    assert status == {("a.xlsx", "location"): 5}
    amount = {(r.source_file, r.sheet_no): r.header for r in S.detect_amount_column(h, cells(spark)).collect()}
    assert amount == {("a.xlsx", 1): "Price", ("b.xlsx", 0): "Amt (AED)"}


def test_detect_date_columns_majority(spark):
    got = {(r.source_file, r.col_no): r.location for r in S.detect_date_columns(headers(spark), cells(spark)).collect()}
    # a.xlsx: 3 of the first 5 cells look like dates; b.xlsx: 1 of 3 does not reach half.
    assert got == {("a.xlsx", 3): "DSV Indoor"}


def test_map_fields_one_field_per_header(spark):
    got = {(r.source_file, r.sheet_no, r.field): r.header for r in S.map_fields(headers(spark)).collect()}
    assert got[("a.xlsx", 1, "amount")] == "Price"
    assert got[("a.xlsx", 1, "case")] == "Case No."
    assert got[("a.xlsx", 1, "site")] == "Status_Location "
    assert got[("a.xlsx", 1, "status")] == "Status Location"


def test_workbook_scan_skips(spark):
    c = cells(spark)
    extra = spark.createDataFrame(
        [("Invoice_x.xlsx", 0, "S", 0, 0, "h", "1", "number"), ("~$a.xlsx", 0, "S", 0, 0, "h", "1", "number")], CELL
    )
    kept = S.workbook_scan(c.unionByName(extra)).select("source_file").distinct().collect()
    assert sorted(r.source_file for r in kept) == ["a.xlsx", "b.xlsx"]


def test_layout_catalog(spark):
    cat = {tuple(r.headers): (r.sheets, r.example_file) for r in S.sheet_layouts(headers(spark)).collect()}
    assert cat[("Box",)] == (1, "b.xlsx")
    assert len(cat) == 4
