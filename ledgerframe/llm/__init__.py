"""Preparation of training data for language models, as Spark jobs.

Each module holds one operation on a table of documents, web pages, vectors or
conversations; ``jobs`` applies them to whole tables with production settings.
"""
