"""Prepare text corpora for language models: extract, filter, deduplicate, tokenize and format."""
