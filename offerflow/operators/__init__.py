"""DataFrame-to-DataFrame operators: cleaning, validation, dimensions,
postcode matching, indicators, reports, history and linking."""
