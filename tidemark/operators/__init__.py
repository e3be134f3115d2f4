"""DataFrame-to-DataFrame operators over event logs."""
