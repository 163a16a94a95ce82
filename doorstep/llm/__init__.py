"""Prepare a text corpus for training language models; see README.md in this folder."""
