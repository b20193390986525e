"""End-to-end plans: named reports, dashboard tables, batch runs, exports and
incremental refreshes."""
