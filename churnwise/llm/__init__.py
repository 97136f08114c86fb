"""Preparing text corpora for language-model training, on Spark DataFrames.

Each module holds one operator: chat formatting, URL filters, token-count rollups,
sequence packing, SpotSigs fingerprints, source mixing, toxicity, exact and near
de-duplication, and quality grading. ``jobs`` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
