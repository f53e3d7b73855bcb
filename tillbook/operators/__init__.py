"""DataFrame-to-DataFrame operators for loading, validating, searching and analysing sales."""
