"""Dataset-level audits of key uniqueness, referential integrity, validation rules and totals."""
