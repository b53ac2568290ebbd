"""Operators that prepare training data for language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the standard tables ``documents``, ``labels`` and ``embeddings``.
"""
