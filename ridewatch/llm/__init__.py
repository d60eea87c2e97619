"""Preparation of text corpora for language-model training: deduplication,
decontamination, scans, classifiers, packing and sharding."""
