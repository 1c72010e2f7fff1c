"""DataFrame-to-DataFrame operators of the vessel pipeline."""
