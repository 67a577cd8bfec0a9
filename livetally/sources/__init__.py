"""Readers that convert change files, change logs and static tables into signed rows."""
