"""Plans wired from the delivery tables: the shared deployment stages, reports and import jobs."""
