"""Market trends and buyer behavior, computed from the latest version of each month."""
