"""Operators that prepare text for training language models.

Each module holds one operator with its own DataFrame interface; ``queries`` runs them over the
tables of one folder.
"""
