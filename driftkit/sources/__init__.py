"""Reading the installation's tables and files, and writing exports and backups."""
