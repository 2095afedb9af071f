"""Warehouse models (staging, intermediate and marts) and their storage locations."""
