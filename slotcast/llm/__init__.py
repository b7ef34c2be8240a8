"""Preparing large text corpora: duplicates, filters, scoring, mixing, chat text."""
