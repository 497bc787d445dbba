"""Column functions on hand-picked values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from cargoflow.functions import locations as LOC
from cargoflow.functions import text as T


def one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_header(spark):
    values = ["Q'ty", "pcs", "boxes", "No.", "cases", "PKGS", "Pkg's", "P'kg", "Packages", "수량", None, "  Status_Location ", "glass", "companies"]
    got = one(spark, T.normalize_header, values)
    assert got == ["quantity", "piece", "box", "number", "cas", "package", "package", "package", "package", "수량", "", "status_location", "glass", "company"]


def test_canonical_location(spark):
    values = ["DSV Al Markaz", "das", None, "  ", " M44 yard ", "Outdoor", "MOSB ATA", "aaa  storage", "Yard 9 "]
    got = one(spark, LOC.canonical_location, values)
    assert got == ["DSV Al Markaz", "das", "UNKNOWN", "UNKNOWN", "DSV Indoor", "DSV Outdoor", "MOSB", "AAA Storage", "Yard 9"]


def test_location_type(spark):
    values = ["DAS", "das", "D.A.S", "AGI Project", "AAA Storage", None, "Hauler Indoor"]
    assert one(spark, LOC.location_type, values) == ["WAREHOUSE", "WAREHOUSE", "UNKNOWN", "SITE", "UNKNOWN", "UNKNOWN", "WAREHOUSE"]


def test_site_code(spark):
    assert one(spark, LOC.site_code, ["mir das", "Shu", None, "x"]) == ["DAS", "SHU", "UNK", "UNK"]


def test_header_location(spark):
    values = ["M44 Indoor", "M1 Markaz", "ETA DSV Indoor", "MOSB ATA", "AAA  Storage", "AGI", "Outdoor Arrival", "Status_Location", None]
    got = one(spark, LOC.header_location, values)
    assert got == ["DSV Indoor", "DSV Al Markaz", "DSV Indoor", "MOSB", "AAA Storage", "UNKNOWN", "DSV Outdoor", "UNKNOWN", "UNKNOWN"]


def test_normalize_site(spark):
    assert one(spark, LOC.normalize_site, ["Das", " DAS ", "D.A.S", "D A S", "", None]) == ["DAS", "DAS", "DAS", "DAS", "UNKNOWN", "UNKNOWN"]


def test_parse_number(spark):
    assert one(spark, T.parse_number, ["12,345.67", " 7 ", "n/a", "NA", "-", "abc", None]) == [12345.67, 7.0, None, None, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", "2024-01-05 00:00:00"), ("2024-01-05 13:45:00", "2024-01-05 13:45:00"), ("01/02/2024", "2024-01-02 00:00:00"),
    ("1/2/2024", "2024-01-02 00:00:00"), ("2024/03/04", "2024-03-04 00:00:00"), ("ATA 2024-02-01", "2024-02-01 00:00:00"),
    ("TBA", None), ("#VALUE!", None), ("-", None),
])
def test_parse_timestamp(spark, text, expected):
    got = one(spark, T.parse_timestamp, [text])[0]
    assert (str(got) if got is not None else None) == expected


def test_status_location(spark):
    df = spark.createDataFrame([(" ", "Indoor WH"), ("SHU ", None), (None, None), ("", ""), ("sitework", None)], "status_location string, status_current string")
    got = [r[0] for r in df.select(LOC.status_location()).collect()]
    assert got == ["DSV Indoor", "SHU", None, None, "Site"]
