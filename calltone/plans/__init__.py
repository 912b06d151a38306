"""Batch jobs and the named table builders over stored inputs."""
