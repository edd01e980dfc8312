"""sources of ledgerlens."""
