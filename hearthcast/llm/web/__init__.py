"""Main-text extraction from web pages with a conditional random field (CRF).

``blocks`` parses a page into leaf blocks and their features, ``crf`` trains and decodes the sequence model,
``layouts`` generates synthetic labeled pages for users without training data, and ``extraction`` combines them.
"""
