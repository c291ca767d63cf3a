"""Per-branch dataflow: bursting reports by branch, totals, row numbers, rendering,
documents and delivery."""
