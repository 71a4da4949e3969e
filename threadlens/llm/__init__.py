"""Preparing language-model training text: deduplication, filters, classifiers, mixing and tokens.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
