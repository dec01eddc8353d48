"""Sentiment measurement over multilingual streams and tables of short posts.

The package is a set of DataFrame -> DataFrame transforms built from native
Spark expressions, shared by batch jobs and Structured Streaming jobs:

- ``sources``: input tables, word lists, raw feed payloads.
- ``functions``: column expressions for text, hashtags and lexicon lookups.
- ``operators``: per-post, window, ranking, label and approximate transforms.
- ``sinks``: archives and text reports.
- ``streaming``: the continuous jobs.
- ``plans``: the end-to-end jobs, each a function of (spark, data_dir).
"""
