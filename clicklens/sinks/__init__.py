"""Writers: text reports, keyed layouts, JDBC, document stores, versioned tables."""
