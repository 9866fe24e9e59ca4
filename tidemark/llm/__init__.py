"""Preparing text for training language models: cleaning, filtering, de-duplicating and encoding documents."""
