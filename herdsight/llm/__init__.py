"""Operators that prepare text collections for language-model training.

Near-duplicate groups, credential scans, sequence packing, balanced shards, chat
formatting, quality scores, line deduplication, benchmark decontamination, token files
and exact vector search.  `queries` applies each of them to the tables of one folder.
"""
