"""Preparation of language-model training text on Spark.

Each module holds one operator, a function from DataFrame to DataFrame.
:mod:`tidewater.llm.queries` applies them to a folder of Parquet tables.
"""
