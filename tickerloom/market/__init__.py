"""DataFrame transformations for assets, price bars and derived metrics."""
