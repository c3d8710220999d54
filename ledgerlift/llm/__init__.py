"""Text corpus preprocessing for language model training.

Filtering: ``quality_rules``, ``quality_classifier``, ``toxicity`` and ``url_filter``.
Deduplication: ``fingerprints`` and ``jaccard_join``.
Training data layout: ``token_counts``, ``mixing``, ``packing`` and ``sharding``.

Operators take a DataFrame of documents with ``doc_id`` and ``text``; ``jobs`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
