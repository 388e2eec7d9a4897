"""Text operators for preparing language-model training data.

Each module is one operator over a table of documents (or web pages): licence
notices, repetition rules, site boilerplate, overlap joins, packed token files,
language labels, benchmark decontamination, shuffled shards, byte-pair encoding
and main-text extraction. Operators take and return DataFrames; the functions
taking ``(spark, data_dir)`` at the end of a module run its operator over the
tables of one folder.
"""
