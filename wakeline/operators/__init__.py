"""DataFrame-to-DataFrame operators over position reports, tracks and ports."""
