"""Operators that turn a text corpus into training data: counting, cleaning, deduplicating and packing."""
