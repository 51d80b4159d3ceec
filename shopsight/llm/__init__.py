"""Building text corpora for language models: tokens, deduplication, filters, packing, search.

Every operator takes and returns Spark DataFrames.  The modules stand beside
the retail analyses and nothing there imports them.
"""
