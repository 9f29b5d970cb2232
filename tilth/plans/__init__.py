"""End-to-end batch jobs: landing, reports, exports, merges and publishing."""
