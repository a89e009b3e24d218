"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (an id and a text)
or, for chats, a table of events. All take DataFrames and return DataFrames;
``queries`` applies them to the tables of a folder.
"""
