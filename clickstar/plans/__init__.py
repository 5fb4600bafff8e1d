"""Multi-step jobs: the warehouse and its loads, layouts, refreshes and the SQL runner."""
