"""Data quality checks to run on a delivery before relying on its extracts."""
