"""Column expressions: typed JSON leaf parsing, timestamp arithmetic, football and odds rules, name similarity."""
