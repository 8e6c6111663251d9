"""Preparing text for language-model training: de-duplication, tokens,
search, personal data, languages, mixing, quality and page extraction.

Every operator takes and returns DataFrames; ``marketlens.llm.queries``
applies each of them to a folder of tables.
"""
