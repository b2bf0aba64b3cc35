"""Operators that turn a document corpus into training data for language models.

Each module holds one operator as functions from DataFrame to DataFrame:
``quality_rules``, ``language_id``, ``line_dedup``, ``near_dedup``, ``packing``,
``nearest_vectors``, ``transcripts``, ``byte_bpe``, ``token_files`` and
``token_counts``.  ``queries`` binds them to a folder of tables.

Documents are rows of ``doc_id`` and ``text`` (some operators also use ``lang``
or ``source``); further columns are ignored, whatever their names.
"""
