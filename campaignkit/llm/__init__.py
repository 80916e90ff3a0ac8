"""Preparing text for training language models: filtering, deduplication, formatting, mixing.

Each module holds one operator with its own interface on DataFrames, and the report over the
landed tables that applies it with production parameters. Nothing else in the library
imports this package.
"""
