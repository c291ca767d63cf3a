"""Column expressions shared by the reports: codes, the run clock, numbers and HTML."""
