"""Operators that prepare text, vectors and web archives for model training.

Each module holds one operator with a general interface, and below it the job
that applies the operator to the tables of a folder.  Operators read only the
columns named in their arguments; other columns, whatever their names, never
matter to them.
"""
