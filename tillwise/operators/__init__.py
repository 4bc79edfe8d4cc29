"""Retail business logic as DataFrame transformations, independent of paths and file formats."""
