"""Preparation of text corpora for language-model training: filtering, de-duplication, tokenizing, packing and archives."""
