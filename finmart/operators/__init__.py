"""DataFrame-to-DataFrame operators: staging, mart, reports, tenants, tables."""
