"""Text-corpus operators: tokenising, deduplication, quality, language, sharding and mixing.

Nothing else in the library imports this subpackage.
"""
