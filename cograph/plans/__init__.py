"""Execution patterns shared by the operators: lineage truncation, skew-resistant ranking, self-joins and search."""
