"""Preparation of text corpora for language-model training.

One module per job: filtering (toxicity, quality, near-duplicates, benchmark
passages, URL rules), extraction of text from HTML, chat formatting, token
counts, nearest neighbours of embeddings and mixing to target shares.
"""
