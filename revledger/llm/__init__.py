"""Preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to the tables of a corpus folder (``documents``, ``labels``,
``pages``, ``embeddings``).
"""
