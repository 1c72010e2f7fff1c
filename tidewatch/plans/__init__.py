"""End-to-end jobs: read the tables under a data root, run, write, return."""
