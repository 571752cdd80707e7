"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on a DataFrame of documents (an id column and a text column) and the
ready-made job that runs it over a folder of tables. All of them read every row and the whole of
every text; null texts count as empty. Columns an operator doesn't name are never touched, so they
may have any name.
"""
