"""Shared corpus utilities: document keys, vectorised tokenisation and hashing, and compact shuffles."""
