"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Unless documented otherwise, each operator:

- processes the full text, treats null as an empty string and replaces invalid UTF-8 with U+FFFD;
- returns every input row, including duplicates, with its output columns added;
- overwrites input columns that share a name with an output column and passes the rest through;
- returns an empty DataFrame with the same columns when the input is empty.
"""
