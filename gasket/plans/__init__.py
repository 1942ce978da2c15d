"""Plans over a whole store: ready-made runs, the SQL catalog and the scheduled jobs."""
