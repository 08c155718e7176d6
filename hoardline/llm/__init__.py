"""Operators that prepare text collections for model training.

Nothing else in the library imports this subpackage.  Every operator takes and returns
DataFrames; ``hoardline.llm.queries`` applies them to the tables of a folder.
"""
