"""DataFrame operators: ledger and stock, transfers, timelines, reports, quality, schema discovery, graph."""
