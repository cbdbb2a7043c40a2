"""Text corpus preparation for model training: filtering, deduplication, scanning, archiving and packing.

Operators take and return DataFrames. Row-level operators preserve the input columns and append their own,
overwriting any with the same name. ``queries`` applies each operator to a folder of tables.
"""
