"""Operators for preparing language-model training data: near-duplicates, personal data,
toxicity, licenses, fingerprints, source mixing, tokenizing, chat repair and scoring."""
