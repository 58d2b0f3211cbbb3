"""Readers for the stored tables, the landed workbooks and the platform's JSON responses."""
