"""Column expressions for time spans, reporting periods, row states and text."""
