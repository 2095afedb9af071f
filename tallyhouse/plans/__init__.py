"""Batch jobs that maintain a warehouse: publishing, loading, building and refreshing."""
