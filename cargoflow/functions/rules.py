"""Default vocabularies.

These word lists decide how free text found in workbooks is read.  Order
matters wherever "first match wins".  Every operator takes them as arguments
with these values as defaults.
"""

from __future__ import annotations

# Canonical warehouse names and the lower-case substrings that name them
# (ledger profile), tested in this order; the first match wins.
LEDGER_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("DSV Al Markaz", ("markaz", "m1")),
    ("DSV Indoor", ("indoor", "m44")),
    ("DSV Outdoor", ("out",)),
    ("MOSB", ("mosb",)),
    ("DSV MZP", ("mzp",)),
    ("DHL WH", ("dhl",)),
    ("AAA Storage", ("aaa",)),
)

# Status profile: the ledger aliases, then the generic storage and site words.
STATUS_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = LEDGER_ALIASES + (
    ("Storage", ("storage",)),
    ("Site", ("site",)),
)

# Site codes, tested in this order against the upper-cased name.
SITE_CODES: tuple[str, ...] = ("AGI", "DAS", "MIR", "SHU")

# Location type words on the trimmed, upper-cased name; warehouse words are tested first.
WAREHOUSE_WORDS: tuple[str, ...] = ("DSV", "DAS", "MOSB", "WAREHOUSE", "WH", "INDOOR", "OUTDOOR", "MARKAZ")
SITE_WORDS: tuple[str, ...] = ("AGI", "MIR", "SHU", "SITE", "PROJECT", "FIELD", "CONSTRUCTION", "PLANT", "STATION")

# Date words removed from a header, in this order, before reading a warehouse name from it.
DATE_WORDS: tuple[str, ...] = ("eta", "etd", "ata", "atd", "date", "time", "arrival", "departure")

# Leading abbreviations expanded after header normalisation, applied in this order.
ABBREVIATIONS: tuple[tuple[str, str], ...] = (
    ("pkg", "package"),
    ("qty", "quantity"),
    ("q ty", "quantity"),
    ("pcs", "pieces"),
    ("pc", "piece"),
    ("ea", "each"),
    ("no", "number"),
    ("wh", "warehouse"),
    ("mr", "material request"),
)

# Header keywords of the case-number column (lower-cased containment).
CASE_KEYWORDS: tuple[str, ...] = ("case", "carton", "box", "mr#", "mr #", "sct ship no")

# Normalised header keywords of the package-quantity column (containment either way).
QUANTITY_KEYWORDS: tuple[str, ...] = ("quantity", "received", "piece", "package", "each", "count", "cnt")

# Header keywords of the amount column: preferred words, then numeric-column words.
AMOUNT_WORDS: tuple[str, ...] = ("amount", "amt")
AMOUNT_FALLBACK_WORDS: tuple[str, ...] = ("qty", "quantity", "price", "value", "금액", "수량", "가격")

# Status roles, in the order a header takes the first one it names.
STATUS_ROLES: tuple[str, ...] = ("warehouse", "site", "current", "location", "storage")

# Standard fields and their header aliases, in rule order.
FIELD_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("date", ("Date", "날짜")),
    ("volume", ("수량", "Qty", "Volume")),
    ("amount", ("금액", "Amount", "Price")),
    ("site", ("위치", "Location", "Site", "창고", "Warehouse")),
    ("status", ("상태", "Status", "Type")),
    ("case", ("케이스", "Case", "Case_No")),
)

# Text values that mean "no value" in invoice workbooks (compared trimmed, any case).
NA_TOKENS: tuple[str, ...] = ("n/a", "na", "-")

# Text date shapes accepted in workbook cells, month first.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy", "yyyy/MM/dd")

# Regular expressions that make a cell look like a date.
DATE_PATTERNS: tuple[str, ...] = (
    r"\d{4}-\d{2}-\d{2}",
    r"\d{2}/\d{2}/\d{4}",
    r"\d{1,2}/\d{1,2}/\d{4}",
    r"\d{4}/\d{2}/\d{2}",
)

# Case-sheet arrival columns: warehouses (hauler_indoor is read as DSV Indoor), then sites.
WAREHOUSE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dsv_indoor", "DSV Indoor"),
    ("dsv_al_markaz", "DSV Al Markaz"),
    ("dsv_outdoor", "DSV Outdoor"),
    ("dsv_mzp", "DSV MZP"),
    ("hauler_indoor", "DSV Indoor"),
    ("mosb", "MOSB"),
    ("aaa_storage", "AAA Storage"),
)
SITE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("agi", "AGI"),
    ("das", "DAS"),
    ("mir", "MIR"),
    ("shu", "SHU"),
)

# Locations that are not places: dropped before stock is accumulated.
NON_LOCATIONS: tuple[str, ...] = ("UNKNOWN", "UNK", "")

# Default allowed difference between counted and expected stock.
DEFAULT_TOLERANCE = 2
