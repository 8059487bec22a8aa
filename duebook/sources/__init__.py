"""Read source tables and write results."""
