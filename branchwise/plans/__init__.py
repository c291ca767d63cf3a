"""The reports of the daily run, one module per subject, and their catalog."""
