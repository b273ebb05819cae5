"""Readers for manifests, archives and delivered files, and sinks for landed files and text."""
