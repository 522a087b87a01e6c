"""Runtime support for jobs: session setup, shared scratch storage and concurrent writes."""
