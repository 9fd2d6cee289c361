"""End-to-end jobs that read source files and write tables and reports."""
