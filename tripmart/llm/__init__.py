"""Text preprocessing for language model training: counting, filtering, deduplication, redaction, packing and sharding.

Operators take a DataFrame with `doc_id` and `text`. They read only the columns they reference, so extra columns never
cause name conflicts. Null text is treated as an empty string, and empty input produces an empty result.
"""
