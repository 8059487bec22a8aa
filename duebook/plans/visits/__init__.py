"""Jobs that process clinic visits."""
