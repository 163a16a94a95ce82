"""End-to-end jobs. Each writes to named subdirectories of `output` and is safe to rerun."""
