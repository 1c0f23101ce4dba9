"""Preparing text corpora for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
returns a DataFrame; :mod:`quotewise.llm.jobs` applies them to the tables of a
dataset folder. Importing the package has no side effects.
"""
