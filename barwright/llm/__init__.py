"""Prepares text corpora for training language models. Nothing else in barwright depends on it."""
