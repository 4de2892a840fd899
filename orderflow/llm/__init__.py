"""Operators that prepare text corpora for training language models:
quality rules, near-duplicate removal, repeated passages, benchmark
contamination, personal data, toxicity, language, licences, URL rules and
source mixing.  :mod:`orderflow.llm.queries` runs them over a folder of
Parquet tables."""
