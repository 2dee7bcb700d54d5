"""DataFrame-to-DataFrame operators over bars, series, warehouses and models."""
