"""Preparing text corpora for language-model training.

Each module holds one operator as plain functions on DataFrames with columns
such as ``doc_id`` and ``text``; :mod:`harvestlens.llm.runs` applies them to
whole tables with production parameters.
"""
