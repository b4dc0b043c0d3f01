"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, tokenisation and web archives, each as a DataFrame operator."""
