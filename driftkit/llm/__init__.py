"""Operators for preparing language-model training data: filtering, fingerprints, joins, mixing, encoding."""
