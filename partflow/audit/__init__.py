"""Storage audits: copy verification, success marker and chunk sequence checks, and inventory."""
