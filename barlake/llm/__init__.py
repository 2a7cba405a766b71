"""Operators and the pipeline that prepare text corpora for training language models."""
