"""Operators that prepare documents, web archives and conversations for language-model training."""
