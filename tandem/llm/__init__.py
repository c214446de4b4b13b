"""Operators for preparing text corpora: tokenising, filtering, de-duplicating, mixing and searching.

Each module holds one operator with a general interface over DataFrames;
`tandem.llm.queries` applies them to a folder of tables. Nothing else in the
library depends on this package.
"""
