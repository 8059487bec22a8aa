"""Fines for clinic bills that were paid late."""
