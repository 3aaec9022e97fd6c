"""Text corpus preprocessing for language model training: filtering, deduplication and layout.

Nothing else in Tarmac depends on this package.
"""
