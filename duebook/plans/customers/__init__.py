"""Jobs for the bank's customer records."""
