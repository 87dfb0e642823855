"""Readers: lake tables, database tables, routing configs, mail exports, workbooks."""
