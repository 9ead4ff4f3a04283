"""Operators that clean, screen, deduplicate and encode text for language-model training.

Every operator takes a DataFrame and column names, reads only the columns it
names, and returns a new DataFrame, so extra columns never clash with its own.
``queries`` applies them to the stored tables.
"""
