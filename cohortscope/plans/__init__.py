"""Plans: join sizing, the whole-log pipeline, stored-table jobs and the
named query catalogue."""
