"""Preparation of training text: filtering, deduplication, scoring, packing and archives.

Every operator takes DataFrames and returns a DataFrame; the functions named
``*_job`` read the tables below a folder and are what a scheduler would call.
"""
