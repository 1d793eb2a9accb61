"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames and a job that applies it to the
``documents`` (or ``embeddings``) table of an input folder. Operators read whole texts,
return one row per input row unless they say otherwise, and share four conventions:

* a null text counts as an empty one;
* columns other than those an operator names are ignored, whatever their names;
* repeated rows are treated as rows of their own;
* an empty table gives an empty result with the same columns.
"""
