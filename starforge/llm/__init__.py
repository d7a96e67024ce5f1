"""Operators that prepare documents for training language models.

Fingerprints, near-duplicate detection, language identification, toxicity
scores, tokenisation, mixing and archiving, each over whole tables of any size.
:mod:`starforge.llm.queries` applies them to the tables of a folder.
"""
