"""Operators that prepare text for model training: sharding, filters, scans, tokens and near duplicates."""
