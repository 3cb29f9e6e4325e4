"""Reports on the landing directory: file inventory, unreadable input and load status."""
