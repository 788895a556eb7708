"""Column expressions: token and word rules, log-line fields, totals-file
fields and number formatting. Everything here is a built-in Spark expression
except the saved-double printer, which runs on aggregated rows only."""
