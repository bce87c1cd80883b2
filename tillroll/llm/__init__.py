"""Prepare text corpora for training language models.

    quality_rules, quality_classifier                     quality filtering
    near_duplicates, sentence_dedup, substring_dedup      deduplication
    decontamination, secret_scan                          benchmark leak and secret detection
    token_counts, packing, token_files                    tokenization and sequence packing

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces an empty result.
- ``doc_id`` may be null or duplicated. Reports return one row per input row.
- Reports ignore extra columns and filters pass them through, regardless of their names.
"""
