"""Machine learning models for review scores, delivery times, delivery zones and sales."""
