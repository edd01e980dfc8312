"""Preparing text for language-model training: token files, filters, near copies, packing, search.

Each module holds one operator with a general interface and, at its end, the
function that runs it over the tables of a folder.
"""
