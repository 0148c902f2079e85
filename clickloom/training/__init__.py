"""Distributed model training."""
