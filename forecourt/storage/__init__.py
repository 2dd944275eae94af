"""Publish results and manage tables on shared storage."""
