"""Readers: feature text, response bodies, stored layers and the remote feed."""
