"""Language identification using character-level language models.

``grams`` extracts character n-grams from text, ``kneser_ney`` fits and evaluates one model per
language, and ``identification`` calibrates and applies the models.
"""
