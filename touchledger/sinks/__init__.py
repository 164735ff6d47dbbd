"""Writers for reports and tables. They never overwrite or delete pre-existing files."""
