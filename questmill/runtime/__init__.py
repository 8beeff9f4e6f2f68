"""Runtime utilities for all jobs: session setup, shared scratch storage and task helpers."""
