"""End-to-end jobs that read the archive and write their results."""
