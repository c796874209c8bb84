"""Readers for job inputs."""
