"""DataFrame-to-DataFrame operators. None of them performs I/O."""
