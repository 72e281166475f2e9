"""Operators for preparing text corpora: cleaning, de-duplication, scoring and mixing."""
