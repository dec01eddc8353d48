"""Corpus preparation for language-model training: near duplicates, token counts, packing, extraction, filters."""
