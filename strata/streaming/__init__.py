"""Checkpointed file streams into bronze, and a streaming silver upsert."""
