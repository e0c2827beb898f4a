"""Domain-independent relational operators."""
