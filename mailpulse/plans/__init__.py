"""End-to-end jobs: rebuilds, range refreshes, replays and reports."""
