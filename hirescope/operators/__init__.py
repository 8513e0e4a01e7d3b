"""DataFrame operators: cleaning, reports, dashboard sets, trends, adverts, quality, models."""
