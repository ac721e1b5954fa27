"""Operations for preparing language-model training data.

Every operator takes DataFrames and column names and returns a DataFrame, and
``tidemark.llm.queries`` applies them to the tables of a corpus folder. Nothing
else in the library imports this package.
"""
