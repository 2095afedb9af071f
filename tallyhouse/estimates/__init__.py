"""Queries that use mergeable sketches and pruned searches where exact counting is too expensive."""
