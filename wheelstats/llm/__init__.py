"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the corpus tables of a data folder and ``corpus_pipeline.py`` chains
several of them into one cleaning run.
"""
