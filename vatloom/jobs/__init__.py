"""End-to-end batch jobs that read and validate folders and write tables. All are safe to rerun."""
