"""DataFrame-to-DataFrame operators. They depend on column roles, but not on storage paths."""
