"""Operators for preparing training text: deduplication, language
identification, decontamination, tokenisation and output."""
