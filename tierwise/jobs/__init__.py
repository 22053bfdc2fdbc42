"""Batch jobs. Each job reads an input directory, writes its outputs and returns its main DataFrame."""
