"""End-to-end jobs over a folder of monitor tables."""
