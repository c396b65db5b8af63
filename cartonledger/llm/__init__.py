"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables ``documents``, ``pages`` and ``benchmark`` of an input folder.
Nothing else in the package imports this subpackage.
"""
