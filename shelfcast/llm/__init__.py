"""Prepare LLM training data from raw pages, documents and conversations.

Each operator takes and returns DataFrames; ``jobs`` runs them on a directory of tables. Columns
added by an operator overwrite input columns of the same name.
"""
