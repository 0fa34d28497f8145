"""Operators for preparing language-model training data: search, sharding,
near duplicates, packing, repeats, licences, personal data, quality rules,
web archives and tokens. Nothing else in the library imports this package."""
