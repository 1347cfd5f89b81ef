"""DataFrame-to-DataFrame steps shared by the named queries."""
