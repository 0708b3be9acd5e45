"""An exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

``shingles`` builds the sets, ``signatures`` computes their signatures, ``candidates`` finds documents
that share a signature, ``verification`` checks their similarity, and ``join`` runs the full pipeline.
"""
