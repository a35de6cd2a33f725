"""End-to-end jobs: read landed tables, run the operators, write the results."""
