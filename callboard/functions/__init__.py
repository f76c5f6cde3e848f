"""Column expressions for dates, JSON values, rosters, schedule types and titles."""
