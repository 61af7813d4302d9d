"""Operators for preparing language-model training data: filtering, deduplication, tokens, packing, search.

Every operator takes a DataFrame (or column names within one) and returns a
DataFrame; ``sensorlake.llm.queries`` applies them to the text tables below a folder.
"""
