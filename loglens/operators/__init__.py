"""DataFrame transformations over log lines: parsing, filters, intervals and reports."""
