"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames of documents or web pages;
``queries`` applies them to the tables of a folder.
"""
