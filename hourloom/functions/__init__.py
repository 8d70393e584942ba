"""Column expressions and header parsers for manually entered spreadsheet data."""
