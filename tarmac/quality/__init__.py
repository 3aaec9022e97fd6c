"""Data quality reports. They describe issues in a delivery and never raise errors or write data."""
