"""Text-corpus jobs: cleaning, deduplicating, scoring, mixing and tokenising documents.

Each module holds one operator as DataFrame functions, and a thin job of
``(spark, data_dir)`` that applies it to its whole input table.  Nothing else
in the library imports this package.
"""
