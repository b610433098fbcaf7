"""Preparing text corpora for language-model training: deduplication, filtering, mixing, packing,
token files and web archives, each as a Spark job over whole tables."""
