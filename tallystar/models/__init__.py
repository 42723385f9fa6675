"""Models that impute missing values in incident records or summarise them."""
