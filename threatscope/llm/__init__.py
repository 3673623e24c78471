"""Operators that prepare text corpora, web pages and vectors for model training.

Each module holds one operator with its own general interface;
``threatscope.llm.runs`` applies them to a folder of tables.
"""
