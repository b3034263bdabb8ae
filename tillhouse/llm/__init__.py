"""Text preprocessing for language model training. Nothing else in the library imports this package.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.

* ``importance``: selection of documents similar to a target set, using importance resampling.
* ``site_templates``: main text extraction from web pages, with site boilerplate removed.
* ``multiset_hash``: incrementally updatable fingerprints that ignore paragraph order.
* ``lexicon``: BPE encoding using a memory-mapped transducer of frequent words, and decoding.
* ``divergence``: quality filters on distance from a language's character and word distributions.
* ``licenses``: license notice detection using conditional compression.
* ``secret_scan``: credential detection and redaction, including under nested encodings.
* ``jaccard_join``: exact grouping of near duplicates.
* ``chunk_dedup``: passage-level deduplication across documents.
* ``packing``: packing of tokens into fixed-length sequences.
* ``queries``: entry points that run each operator on a directory of input tables.
"""
