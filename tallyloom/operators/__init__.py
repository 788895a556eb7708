"""DataFrame operators: word statistics, access-log statistics, usage
totals and bills, and approximate summaries."""
