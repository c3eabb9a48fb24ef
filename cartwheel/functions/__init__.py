"""Column expressions shared by the operators: text rules, strict parsers, seeded draws."""
