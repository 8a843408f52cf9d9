"""Prepare web pages and documents as training data for language models."""
