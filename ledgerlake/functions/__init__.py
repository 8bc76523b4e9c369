"""Column-level helpers: parsing, money arithmetic, hashing and JSON field access."""
