"""Preparation of language-model training text: filters, de-duplication, packing and token files."""
