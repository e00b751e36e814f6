"""Operators for preparing language-model training data as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` applies them to the tables
``documents``, ``pages``, ``embeddings`` and ``benchmark`` of a data folder.
"""
