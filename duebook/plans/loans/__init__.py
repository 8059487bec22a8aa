"""Loan portfolio jobs: arrears, statements, implied rates and archiving."""
