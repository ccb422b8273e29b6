"""Preparation of training text: filtering, deduplication, scoring, mixing and packing.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to a folder of tables.
"""
