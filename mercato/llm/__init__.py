"""Operators that turn a crawl of documents into training data for language models."""
