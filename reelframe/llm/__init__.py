"""Preparing a text corpus for training language models, as Spark jobs over whole tables.

License scans, language identification, near-duplicate and repeated-passage
removal, benchmark decontamination, toxicity scores, exact code search and
tokenization.  ``queries`` applies the operators to the tables of a folder.
"""
