"""Column expressions shared by the jobs: rounding, time parsing, text cleaning, bands."""
