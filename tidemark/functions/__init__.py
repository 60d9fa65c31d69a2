"""Column expressions shared by the jobs: JSON values, aliases, geometry, time, text."""
