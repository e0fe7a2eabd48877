"""Preparation of training text: filtering, de-duplication, redaction, search, mixing, encoding.

Nothing else in the library imports this package.  Each module holds one
operator with its own general interface, and one function of
``(spark, root)`` that applies it to the stored tables under ``root``.
"""
