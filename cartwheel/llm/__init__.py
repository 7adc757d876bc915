"""Operators that prepare text corpora for language-model training.

Each module holds one operator: sequence packing, language-model scoring,
toxicity grading, subword encoding, URL rules, language identification, exact
text search, near-duplicate detection, main-text extraction and tokenizer
fertility rules. Nothing outside this subpackage imports it.
"""
