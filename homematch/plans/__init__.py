"""Composed plans: the search run, the account fold, and table-level queries."""
