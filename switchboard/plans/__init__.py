"""End-to-end jobs: cleaning, exploration prep, publishing and resumable runs."""
