"""operators of ledgerlens."""
