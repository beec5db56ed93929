"""Column expressions: the cleaning rules, key derivation and row ordering."""
