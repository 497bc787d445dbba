"""cargoflow: warehouse and cargo logistics analytics on Spark.

Messy case sheets, workbook cells, invoices and transfer logs become a clean
movement ledger; from it the library computes daily stock, reconciliation
against expected counts, case timelines, gap-free monthly reports, data-quality
profiles and RDF triples.  Every operator is a lazy DataFrame function.
"""

__version__ = "0.1.0"
