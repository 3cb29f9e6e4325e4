"""Validation and dead-letter jobs: writing, inspecting and replaying rejects, and monitoring their volume."""
