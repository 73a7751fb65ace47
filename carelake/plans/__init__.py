"""The jobs: silver cleaning, the gold star schema, reports, analytics, audits, warehouse loads and the daily refresh."""
