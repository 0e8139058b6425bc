"""Lightweight models trained on collection history and used to guide further collection."""
