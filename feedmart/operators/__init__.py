"""DataFrame-to-DataFrame operators of the feed pipeline."""
