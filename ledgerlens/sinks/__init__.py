"""Writers for report files (CSV with byte-order mark, JSON Lines)."""
