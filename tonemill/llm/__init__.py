"""Text corpus preparation for language model training: filter, deduplicate, redact, pack, shard.

Operators take a DataFrame and add result columns, overwriting existing columns of the same name.
All other columns pass through. Nothing else in the library depends on this package.
"""
