"""DataFrame -> DataFrame operators; I/O stays in ledgerline.sources."""
