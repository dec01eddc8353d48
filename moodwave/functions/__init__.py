"""Column expressions: text, hashtags and lexicon lookups."""
