"""Preparation of text corpora for language-model training.

One module per operator; ``queries`` applies them to whole tables. Nothing else
in the library imports this package.
"""
