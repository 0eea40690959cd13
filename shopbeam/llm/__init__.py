"""Preparing text for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or URLs;
``queries`` applies them to the tables in a folder. Nothing else in the
library imports this subpackage.
"""
