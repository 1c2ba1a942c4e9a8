"""Transfer planning before any data is copied: validation, matching, splitting and numbering."""
