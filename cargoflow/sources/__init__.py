"""Readers for the stored tables, workbook cells and invoices."""
