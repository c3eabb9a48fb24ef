"""Table-level operators: cleaning, conformance, checks, keys, graphs, itemsets, sketches."""
