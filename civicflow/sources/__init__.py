"""Where data enters and leaves: declared schemas, typed table scans and writes, CSV import and export."""
