"""Column expressions shared by every job: revenue, customer keys, dates, names."""
