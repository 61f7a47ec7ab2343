"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: cleaning rules,
exact and near duplicates, source mixing, packing, token files, toxicity,
personal data, url filtering and chat transcripts.  ``jobs`` runs each over a
folder of tables.  Nothing outside this subpackage imports it.
"""
