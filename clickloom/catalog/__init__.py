"""Product catalog change processing, version history and per-product reports."""
