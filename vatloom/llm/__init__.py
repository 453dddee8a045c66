"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Operators that add columns overwrite input
columns of the same name and preserve the rest. An empty input always produces an empty result.

Text may contain invalid UTF-8 bytes. The quality, PII and tokenization operators read them as
U+FFFD, and redacted text retains that replacement. All other operators use the raw bytes.
"""
