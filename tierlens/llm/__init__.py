"""Operators that turn a document corpus into language-model training data.

Every operator takes and returns DataFrames and can be used alone:

- ``word_repeats``     remove word passages that already appeared earlier in the corpus
- ``byte_repeats``     remove byte passages that appear more than once anywhere
- ``token_files``      count the tokens of each document in flat token files
- ``packing``          pack examples into fixed-length training sequences
- ``hamming_search``   exact nearest neighbours of binary codes
- ``quality_rules``    rule ledger, versioned policies and their ablations
- ``simhash``          fingerprints of documents and their near-duplicate groups
- ``language``         language identification
- ``quality_ranker``   quality scores learned from labelled documents
- ``byte_bpe``         byte-level tokenisation and its inverse
- ``piece_tokens``     SentencePiece tokenisation and its inverse
- ``hard_negatives``   near vectors of another label, for contrastive training
- ``clusters``         exact clusters of vectors around centroids

``jobs`` applies them to a folder of tables.
"""
