"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with an integer `doc_id` and a string `text`. Either may contain nulls or duplicates.
Other columns never affect the result, regardless of their names. An output column overwrites any existing column of the
same name. Nothing else in the library depends on this package.
"""
