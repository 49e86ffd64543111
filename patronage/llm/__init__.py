"""Operators that prepare text corpora for training language models.

``subword_lm``       text probability marginalized over all subword segmentations
``language_id``      language identification with string kernels
``decontamination``  detection and removal of benchmark passages
``lsh_forest``       near-duplicate detection for texts
``warc``             web archives as tables of payload chunks
``chunked_bpe``      byte-level BPE that encodes shared passages once
``nn_descent``       near-duplicate detection for embeddings
``url_filter``       rule-based URL filtering, with boosted trees for unmatched URLs
``reply_trees``      chat transcripts from the best branches of reply trees
``license_scan``     detection of licence texts and notices in documents
``queries``          queries that run each operator on a directory of corpus tables

Nothing else in the library depends on this package.
"""
