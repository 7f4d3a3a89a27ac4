"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of tables.
"""
