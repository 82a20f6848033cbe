"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``queries`` applies them to the tables of a lake folder.  Nothing else in the
library depends on this package.
"""
