"""Readers and writers for samples, fitted state and the folders that hold them."""
