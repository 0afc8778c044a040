"""DataFrame-to-DataFrame operators of the catalog, page, landing and entry jobs."""
