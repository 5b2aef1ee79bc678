"""Operators that turn raw text into training data for language models.

Each module holds one operator (``DataFrame`` in, ``DataFrame`` out) with the
reasons for its design; ``jobs`` applies them to the ``documents`` and
``benchmark`` tables of a folder. Nothing outside this package imports it.
"""
