"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels`` of a folder.
"""
