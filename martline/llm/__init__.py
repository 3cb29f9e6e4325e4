"""Prepare text and embeddings for model training: filter, deduplicate, tokenize, pack, search and shard.

Spark handles partitioning and shuffles, and tasks use numpy and Arrow on batches of bounded size. Intermediate
results are written under ``spark.checkpoint.dir``. Nothing else in the library depends on this package.
"""
