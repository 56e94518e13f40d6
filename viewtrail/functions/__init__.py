"""Column expressions: decoding, parsing, calendar arithmetic and business labels."""
