"""Operators for preparing language-model training data.

Nothing outside this package imports it. Each module holds one operator with a
general interface, and a ``q_`` function that applies it to a folder of tables.
"""
