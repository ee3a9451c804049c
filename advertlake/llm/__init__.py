"""Preparing text corpora for training language models: deduplication,
quality scoring, decontamination, extraction and packing."""
