"""Warehouse models: staging, intermediate, star schema and status history."""
