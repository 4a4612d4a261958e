"""DataFrame-to-DataFrame operators; each one is a lazy plan fragment."""
