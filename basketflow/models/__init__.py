"""Distributed model training, persistence and batch scoring."""
