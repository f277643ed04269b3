"""Text corpus preprocessing for language-model training: filter, deduplicate, mix and tokenize.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting
operators ignore other columns. Filters and transforms pass them through, regardless of name.
Empty input produces empty output.
"""
