"""DataFrame-to-DataFrame operators over the snapshot fact and the raw extracts."""
