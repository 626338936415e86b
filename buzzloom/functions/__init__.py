"""Column expressions for ids, calendar fields, tokenization, search matching and JSON parsing."""
