"""Readers and writers: table folders, the retrying record fetch and JSON Lines
landing."""
