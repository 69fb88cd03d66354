"""The staging layer: feed cleaning, idempotent daily loads, upserts and deletes."""
