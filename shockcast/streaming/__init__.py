"""Incremental and streaming maintenance of the feature and sentiment tables."""
