"""Preparing text corpora for training language models.

Deduplication, decontamination, quality and language filters, page text
extraction, web archives, licence scans, perplexity, source mixing,
importance resampling, sequence packing and tokenizer alignment.
"""

from vitrina import ship_with_udfs

ship_with_udfs()
