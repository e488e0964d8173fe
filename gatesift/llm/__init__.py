"""Operators that turn raw documents into training text for language models."""
