"""DataFrame-to-DataFrame transformations. Callers are responsible for loading the input data."""
