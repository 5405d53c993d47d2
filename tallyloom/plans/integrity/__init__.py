"""Cross-table integrity: key audits of the raw inputs and cascading deletes."""
