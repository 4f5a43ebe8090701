"""Readers and schema definitions for the raw inputs."""
