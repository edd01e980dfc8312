"""plans of ledgerlens."""
