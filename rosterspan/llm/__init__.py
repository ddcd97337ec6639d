"""Text preprocessing operators for language model training.

Each takes a DataFrame and reads only its documented columns, so other columns may have any name. Texts are never
truncated, and invalid UTF-8 bytes are treated as U+FFFD. A *word* is a sequence of characters other than
ASCII whitespace.
"""
