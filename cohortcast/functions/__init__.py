"""Column expressions for missing values, key hashing and parsing delimited lines."""
