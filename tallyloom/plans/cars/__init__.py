"""Car sales: a dealer's flat export, normalised into six tables, with price and customer reports."""
