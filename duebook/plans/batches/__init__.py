"""Entry points that load the extracts and run several jobs as one restartable batch."""
