"""Recover interrupted or corrupted transfers, copying only the bytes that are still needed."""
