"""The star schema: pure, lazy transformations from raw text to fact and dimension rows."""
