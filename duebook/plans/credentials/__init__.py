"""Employee logins and initial passwords."""
