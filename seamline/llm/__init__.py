"""Preparation of text corpora for language-model training.

One module per operator: benchmark decontamination (``phrase_index``), secret
scans (``secret_ledger``), main text of web pages (``main_text``), exact top-k
vector search (``topk``), toxicity (``toxicity``), near-duplicates
(``simhash``), repeated passages (``repeats``), web archives (``warc``), token
counts of flat token files (``token_files``), sequence packing (``packing``),
approximate vector search (``multi_index``), repair of conversations
(``dialogue``) and spelling variants (``spelling``).  ``queries`` applies them to a folder of tables.

All take and return DataFrames and name the id and text columns they read;
other columns are ignored, whatever their names.
"""
