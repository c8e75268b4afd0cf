"""Preparation of text and vectors for language-model training.

Each module holds one operation on tables of documents (`doc_id`, `text`, ...)
or vectors, as a function from DataFrame to DataFrame, and a job of
`(spark, tables_folder)` that applies it to a whole table.
"""
