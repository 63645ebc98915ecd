"""Jobs: each reads a folder of the installation's tables and returns one result."""
