"""DataFrame transformations for feeds, articles, model responses and asset linking."""
