"""Operators that prepare text for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions; ``queries`` has
ready-made jobs over a folder of tables.  Texts, ids and labels are ordinary columns;
the functions pick the columns they are told to use and ignore all others, whatever
their names.
"""
