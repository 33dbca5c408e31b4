"""Generic DataFrame operators and fitted steps. They take column names and contain no vehicle-specific logic."""
