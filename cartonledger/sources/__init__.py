"""Input tables with fixed schemas and the XLSX workbook decoder."""
