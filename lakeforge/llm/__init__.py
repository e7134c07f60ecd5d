"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function and, in ``queries``,
a thin job over a folder of tables.  Nothing else in the library imports this package.

    langid        language identification (FTRL logistic regression on character n-grams)
    quality       quality classifier (averaged subword embeddings)
    toxicity      toxicity scores from nearest labelled examples
    urlfilter     accept or reject URLs by rules and character language models
    pii           format-preserving pseudonyms for personal numbers, dates and addresses
    neardup       near-duplicate documents by shingle Jaccard similarity
    embeddup      near-duplicate embeddings through an inverted multi-index
    decontaminate benchmark passages found by winnowed fingerprints
    repeats       long byte strings that repeat anywhere in the corpus
    packing       best-fit packing of token sequences
"""
