"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators read only the columns they require, so extra input columns are safe regardless of their names.
"""
