"""Data sources: landed JSON responses parsed into typed rows, and stored facts for reports."""
