"""Text preparation for language-model training: archiving, filtering, deduplication and mixing.

Nothing else in hirelake depends on this package. Its README describes the operators.
"""
